SELECT spell, hesid, hrgcode, admiage, spelstart, spelend, speldur, admimeth, classpat,
       dt_effect, dt_expire, trf_outp, trf_dayc, trf_oelec, trf_nelec,
       trim_oelec, trim_nelec, trim_pay, ssem_valid, ssem_pc, trf_ssem
FROM priced_spells
