"""Registry of jobs by name. A job takes a session and a staging folder, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardledger.models import (
    coding,
    forecast,
    identity,
    linkage,
    risks,
    segments,
    stay_length,
)
from wardledger.plans import (
    amendments,
    backfill,
    deliveries,
    loading,
    payments,
    publishing,
    steps,
    tariff_changes,
)
from wardledger.reports import (
    assurance,
    audit_samples,
    data_quality,
    demand,
    estimates,
    finance,
    pathways,
    stay_lengths,
)
from wardledger.streaming import episodes, messages

Job = Callable[..., DataFrame]

_ALL_JOBS = (
    payments.calculate_payments,
    payments.calculate_payments_corrected,
    payments.calculate_payments_strict,
    loading.load_episodes,
    loading.load_tariff_history,
    loading.preprocess_stage,
    loading.build_spells,
    loading.import_price_sheets,
    steps.scan_episodes,
    steps.normalise_codes,
    steps.conform_episodes,
    steps.enforce_contract,
    steps.stamp_validity,
    steps.scan_tariff_sheet,
    steps.null_sentinel,
    steps.resolve_elective_prices,
    steps.mask_short_stay_rates,
    steps.parse_money_columns,
    steps.parse_percent_columns,
    steps.normalise_tariff_sheet,
    steps.build_tariff_history,
    steps.preprocess,
    steps.first_episode_values,
    steps.last_episode_end,
    steps.episode_spell_values,
    steps.distinct_spells,
    steps.add_stay_days,
    steps.add_surrogate_key,
    steps.match_tariff,
    steps.flag_admission_method,
    steps.flag_stay_conditions,
    steps.classify_spells,
    steps.register_sql_functions,
    steps.add_excess_days,
    steps.add_long_stay_payment,
    steps.price_spells,
    steps.replace_table,
    steps.read_payments,
    steps.write_clustered,
    deliveries.import_extract_files,
    deliveries.admit_extract_files,
    deliveries.price_delivered_files,
    amendments.merge_episode_feed,
    amendments.reprice_amended_stays,
    amendments.episode_version_history,
    amendments.payments_as_known,
    tariff_changes.merge_price_revisions,
    tariff_changes.reprice_revised_tariffs,
    tariff_changes.extend_tariff_years,
    backfill.backfill_payment_months,
    publishing.refresh_catalog_tables,
    publishing.release_pseudonymised_payments,
    data_quality.episode_violations,
    data_quality.withheld_stays,
    data_quality.profile_staged_columns,
    data_quality.episode_sequence_audit,
    data_quality.inconsistent_stays,
    data_quality.derived_field_audit,
    assurance.payment_sense_check,
    assurance.unpaid_spells,
    assurance.episode_reconciliation,
    assurance.duplicate_stays,
    assurance.tariff_hazards,
    assurance.stays_paid_twice,
    assurance.rule_set_impact,
    assurance.payment_outliers,
    finance.payment_rollup,
    finance.hrg_payment_statement,
    finance.costliest_spells,
    finance.price_volume_variance,
    finance.monthly_income_accrual,
    finance.year_to_date_payments,
    finance.patient_cost_concentration,
    finance.attribute_episode_payments,
    stay_lengths.casemix_adjusted_stay,
    stay_lengths.trim_point_sensitivity,
    stay_lengths.recompute_trim_points,
    stay_lengths.converged_trimmed_stay,
    demand.daily_bed_occupancy,
    demand.elective_waiting_times,
    demand.frequent_emergency_patients,
    pathways.emergency_readmissions,
    pathways.overlapping_stays,
    pathways.continuous_care_periods,
    pathways.hrg_transitions,
    pathways.expected_pathway_payment,
    estimates.approx_distinct_patients,
    estimates.approx_payment_quantiles,
    estimates.approx_frequent_codings,
    audit_samples.stratified_audit_sample,
    audit_samples.monetary_unit_sample,
    episodes.stream_spell_payments,
    episodes.stream_daily_admissions,
    messages.stream_feed_ingest,
    messages.stream_amended_totals,
    messages.stream_stay_completion,
    messages.stream_feed_health,
    identity.link_patient_ids,
    linkage.probable_patient_matches,
    risks.predict_long_stay,
    risks.predict_readmission,
    coding.estimate_uncoded_payment,
    coding.suggest_hrg,
    coding.unusual_coding_scores,
    stay_length.stay_length_drivers,
    segments.patient_segments,
    forecast.forecast_weekly_payments,
)
JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}


def accepts_parameter(job: Job, parameter: str) -> bool:
    """Return whether a job accepts the given parameter, such as ``warehouse``."""
    return parameter in inspect.signature(job).parameters


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
