SELECT spell, hesid, hrgcode, admiage, spelstart, spelend, speldur, admimeth, classpat,
       tariff_year, category, base_price, trim_point, excess_days, long_stay_payment, final_payment
FROM priced_spells
