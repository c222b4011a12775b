"""Named jobs: each reads the tables under ``folder`` and returns its result.

Every function here takes ``(spark, folder)`` and runs one job with its
standard parameters (the billing week ending 2017-11-04, dealer 27506, four
payment batches, ...). The functions in :mod:`waybill.plans` take the same
parameters explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.calendar import YEAR_2017
from waybill.plans import dispatch_billing as billing
from waybill.plans import (corrections, estimates, held_back, history, invoice, invoice_detail, models,
                           operations, payments, quality, reconciliation, runs, settlement,
                           settlement_audit)
from waybill.session import checkpoint_folder
from waybill.sources import exports, loads
from waybill.sources.publish import latest_version, read_latest
from waybill.sources.replaceable import replace_partitions, show_version
from waybill.sources.tables import Tables

WEEK_END = "20171104"
RUN_DATE = "2017-11-08"


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _output_folder(spark: SparkSession, job: str) -> str:
    """Where a job keeps its files: ``<spark.waybill.output.dir>/<job>``.

    Runs that share this setting replace or extend each other's outputs. Without
    it a run is a trial, with a folder of its own beside the checkpoints.
    """
    root = spark.conf.get("spark.waybill.output.dir", None)
    if root:
        return f"{root}/{job}"
    return f"{checkpoint_folder(spark)}/waybill-output/{job}/{uuid.uuid4().hex}"


def _output_table(spark: SparkSession, job: str) -> str:
    """Catalog table that shows a job's newest files, in ``spark.waybill.output.database``."""
    database = spark.conf.get("spark.waybill.output.database", None)
    return f"{database}.waybill_{job}" if database else f"waybill_{job}"


def _model_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one fitted model; earlier models stay."""
    return f"{_output_folder(spark, job)}/model-{uuid.uuid4().hex}"


# ---- location invoice ----------------------------------------------------

def location_invoice(spark: SparkSession, folder: str) -> DataFrame:
    return invoice.location_invoice(_t(spark, folder), WEEK_END)


def location_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    return invoice.location_invoice_totals(_t(spark, folder), WEEK_END)


def delivery_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return invoice.delivery_subtotals(_t(spark, folder), WEEK_END)


def guarantee_totals(spark: SparkSession, folder: str) -> DataFrame:
    return invoice.guarantee_totals(_t(spark, folder), WEEK_END)


def dispatch_accessorials(spark: SparkSession, folder: str) -> DataFrame:
    return invoice.dispatch_accessorials(_t(spark, folder), WEEK_END)


def stop_accessorials(spark: SparkSession, folder: str) -> DataFrame:
    return invoice.stop_accessorials(_t(spark, folder), WEEK_END)


def invoice_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    return invoice.invoice_adjustments(_t(spark, folder), WEEK_END)


def accessorial_pivot_all_types(spark: SparkSession, folder: str) -> DataFrame:
    return invoice.accessorial_pivot_all_types(_t(spark, folder), WEEK_END)


def late_invoice_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.late_invoice_corrections(_t(spark, folder))


def location_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_detail.location_invoice_lines(_t(spark, folder))


def division_week_invoice_summary(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_detail.division_week_invoice_summary(_t(spark, folder))


# ---- dispatch billing ----------------------------------------------------

def dispatch_billing(spark: SparkSession, folder: str) -> DataFrame:
    return billing.dispatch_billing(_t(spark, folder), WEEK_END)


def dispatch_mileage_bands(spark: SparkSession, folder: str) -> DataFrame:
    return billing.dispatch_mileage_bands(_t(spark, folder), WEEK_END)


def failed_stop_counts(spark: SparkSession, folder: str) -> DataFrame:
    return billing.failed_stop_counts(_t(spark, folder), WEEK_END)


def dock_delay_counts(spark: SparkSession, folder: str) -> DataFrame:
    return billing.dock_delay_counts(_t(spark, folder), WEEK_END)


# ---- contractor settlement -----------------------------------------------

def contractor_settlement(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.contractor_settlement(_t(spark, folder), WEEK_END)


def compensation_charge_lines(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.compensation_charge_lines(_t(spark, folder), WEEK_END)


def tablet_charges(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.tablet_charges(_t(spark, folder), WEEK_END)


def insurance_charges(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.insurance_charges(_t(spark, folder), WEEK_END)


# ---- payments --------------------------------------------------------------

def payment_submission(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_submission(_t(spark, folder))


def payment_submission_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_submission_all_batches(_t(spark, folder))


def payment_submission_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_submission_all_batches(_t(spark, folder), scale=2, separate_keys=True)


def posted_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    return payments.posted_transaction_ids(_t(spark, folder))


def eligible_payment_txns(spark: SparkSession, folder: str) -> DataFrame:
    return payments.eligible_payment_txns(_t(spark, folder))


def payment_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_duplicate_keys(_t(spark, folder))


def unambiguous_payment_txns(spark: SparkSession, folder: str) -> DataFrame:
    return payments.unambiguous_payment_txns(_t(spark, folder))


def pending_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return payments.pending_submissions(_t(spark, folder))


def payment_records(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_records(_t(spark, folder))


def payment_batch_balance(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_batch_balance(_t(spark, folder))


def balanced_ordered_batches(spark: SparkSession, folder: str) -> DataFrame:
    return payments.balanced_ordered_batches(_t(spark, folder))


def unposted_not_in(spark: SparkSession, folder: str) -> DataFrame:
    return payments.unposted_not_in(_t(spark, folder))


def held_back_payments(spark: SparkSession, folder: str) -> DataFrame:
    return held_back.held_back_payments(_t(spark, folder))


# ---- reconciliation ------------------------------------------------------

def orphan_postings(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.orphan_postings(_t(spark, folder))


def accounts_missing(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.accounts_missing(_t(spark, folder))


def concat_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.concat_key_collisions(_t(spark, folder))


def payment_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.payment_daily_totals(_t(spark, folder))


def payment_reconciliation_status(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.payment_reconciliation_status(_t(spark, folder))


def posting_lag_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.posting_lag_weekly(_t(spark, folder))


def posted_payment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.merge_postings_into(
        spark, _output_folder(spark, "posted_payment_upsert"), _t(spark, folder)["posted_payments"],
        "posted_payments")


def account_link_groups(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.account_link_groups(_t(spark, folder))


# ---- operations ------------------------------------------------------------

def rate_branch_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return operations.rate_branch_mismatch(_t(spark, folder))


def uninvoiced_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    return operations.uninvoiced_adjustments(_t(spark, folder))


def dispatch_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return operations.dispatch_version_conflicts(_t(spark, folder))


def truck_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return operations.truck_name_collisions(_t(spark, folder))


def mileage_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return operations.mileage_band_distribution(_t(spark, folder))


def failed_delivery_rates(spark: SparkSession, folder: str) -> DataFrame:
    return operations.failed_delivery_rates(_t(spark, folder))


def branch_week_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return operations.branch_week_kpis(_t(spark, folder))


def orphan_operational_rows(spark: SparkSession, folder: str) -> DataFrame:
    return operations.orphan_operational_rows(_t(spark, folder))


def weekly_location_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return operations.weekly_location_revenue(_t(spark, folder))


def top_locations_by_accessorials(spark: SparkSession, folder: str) -> DataFrame:
    return operations.top_locations_by_accessorials(_t(spark, folder))


def dispatch_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return operations.merge_dispatches_into(
        spark, _output_folder(spark, "dispatch_current_upsert"), _t(spark, folder)["dispatches"])


def contractor_truck_groups(spark: SparkSession, folder: str) -> DataFrame:
    return operations.contractor_truck_groups(_t(spark, folder))


def contractor_activity_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return operations.contractor_activity_weekly(_t(spark, folder))


def billing_week_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return operations.billing_week_bounds(_t(spark, folder))


# ---- history and settlement analytics -------------------------------------

def location_invoice_history(spark: SparkSession, folder: str) -> DataFrame:
    job = "location_invoice_history"
    return replace_partitions(history.location_invoice_history(_t(spark, folder)),
                              _output_table(spark, job), _output_folder(spark, job), "week_end",
                              YEAR_2017)


def dispatch_billing_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.dispatch_billing_history(_t(spark, folder))


def contractor_settlement_history(spark: SparkSession, folder: str) -> DataFrame:
    job = "contractor_settlement_history"
    return replace_partitions(history.contractor_settlement_history(_t(spark, folder)),
                              _output_table(spark, job), _output_folder(spark, job), "week_end",
                              YEAR_2017)


def contractor_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return history.contractor_weekly_totals(_t(spark, folder))


def location_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    return history.location_week_over_week(_t(spark, folder))


def contractor_margin_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return history.contractor_margin_weekly(_t(spark, folder))


def compensation_long(spark: SparkSession, folder: str) -> DataFrame:
    return history.compensation_long(_t(spark, folder))


def contractor_deposit_running(spark: SparkSession, folder: str) -> DataFrame:
    return history.contractor_deposit_running(_t(spark, folder))


def settlement_export_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return settlement_audit.settlement_export_reconciliation(_t(spark, folder))


def insurance_unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.insurance_unmatched_codes(_t(spark, folder))


# ---- data quality ----------------------------------------------------------

def late_row_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_row_profile(_t(spark, folder))


def exact_repeat_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_repeat_profile(_t(spark, folder))


def date_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_key_audit(_t(spark, folder))


# ---- estimates and samples -------------------------------------------------

def approx_distinct_borrowers_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_borrowers_weekly(_t(spark, folder))


def approx_miles_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_miles_quantiles(_t(spark, folder))


def approx_heavy_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_heavy_borrowers(_t(spark, folder))


def approx_charge_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_charge_quantiles(_t(spark, folder))


def sampled_dispatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.sampled_dispatch_audit(_t(spark, folder))


def approx_distinct_trucks_per_location(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_trucks_per_location(_t(spark, folder))


# ---- loads, exports and the weekly run -------------------------------------

def payment_txn_load(spark: SparkSession, folder: str) -> DataFrame:
    out = _output_folder(spark, "payment_txn_load")
    raw = loads.read_declared(spark, f"{folder}/payment_txns.parquet", "payment_txns")
    loads.load_payment_txns(raw, f"{out}/clean", f"{out}/quarantine")
    show_version(spark, _output_table(spark, "payment_txn_load"), latest_version(spark, f"{out}/clean"))
    return read_latest(spark, f"{out}/clean").select(*raw.columns)


def charge_load_validation(spark: SparkSession, folder: str) -> DataFrame:
    out = _output_folder(spark, "charge_load_validation")
    raw = loads.read_declared(spark, f"{folder}/accessorial_charges.parquet",
                              "accessorial_charges")
    loads.load_charges(raw, f"{out}/clean", f"{out}/quarantine")
    show_version(spark, _output_table(spark, "charge_load_validation"),
                 latest_version(spark, f"{out}/clean"))
    return read_latest(spark, f"{out}/clean").select(*raw.columns)


def payment_batch_export(spark: SparkSession, folder: str) -> DataFrame:
    records = payments.payment_submission_all_batches(_t(spark, folder))
    return exports.export_payment_batches(records, RUN_DATE,
                                          _output_folder(spark, "payment_batch_export"),
                                          _output_table(spark, "payment_batch_export"))


def payment_batch_send(spark: SparkSession, folder: str) -> DataFrame:
    return exports.send_payment_batch(_t(spark, folder), RUN_DATE,
                                      _output_folder(spark, "payment_batch_send"),
                                      table=_output_table(spark, "payment_batch_send"))


def contractor_settlement_export(spark: SparkSession, folder: str) -> DataFrame:
    lines = settlement.contractor_settlement(_t(spark, folder), WEEK_END)
    return exports.export_settlement(lines, WEEK_END,
                                     _output_folder(spark, "contractor_settlement_export"),
                                     _output_table(spark, "contractor_settlement_export"))


def weekly_billing_run(spark: SparkSession, folder: str) -> DataFrame:
    return runs.weekly_billing_run(_t(spark, folder), RUN_DATE, None,
                                   _output_folder(spark, "weekly_billing_run"),
                                   _output_table(spark, "weekly"))


# ---- models and forecasts --------------------------------------------------

def failed_stop_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.failed_stop_model(_t(spark, folder),
                                    _model_folder(spark, "failed_stop_model"))


def reversal_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.reversal_model(_t(spark, folder), _model_folder(spark, "reversal_model"))


def dispatch_total_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.dispatch_total_model(_t(spark, folder),
                                       _model_folder(spark, "dispatch_total_model"))


def charge_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return models.charge_anomaly_scores(_t(spark, folder))


def dock_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.dock_delay_forecast(_t(spark, folder))
