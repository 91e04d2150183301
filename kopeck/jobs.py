"""Runnable jobs: each takes a Spark session and a folder of input tables.

The folder holds the detail tables, the raw extracts and the lookups as
``<name>.parquet``. Jobs that write tables create a fresh warehouse in the
session's shared checkpoint folder, so runs never overwrite each other.
Report parameters default to the values used in the bank's examples and can
be passed as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopeck.contracts import CONTRACTS, DETAIL_TABLES, EXTRACT_TARGETS, F101_COLUMNS, MART_MEASURE, TURNOVER_COLUMNS
from kopeck.functions.calendar import as_date, month_end, month_start, months_between
from kopeck.operators import extracts as ex
from kopeck.functions.text import parse_date_rule, trimmed
from kopeck.operators.categories import attach_counts, category_counts, folded_counts
from kopeck.operators.directories import parse_directory
from kopeck.operators.quality import approx_cardinality, missing_references, profile, repeated_keys, required_and_length
from kopeck.operators.upserts import changes_by_month, classify_changes
from kopeck.operators.validity import rows_valid_on
from kopeck.operators.versions import days_without_single_version, version_gaps_and_overlaps
from kopeck.plans import form101 as f101
from kopeck.plans.balances import daily_balances
from kopeck.plans.marts import rebuild_form101, store_form101, store_turnover
from kopeck.plans.turnover import active_accounts, daily_turnover, valuation_issues
from kopeck.plans.turnover import postings_in_roubles as _postings_in_roubles
from kopeck.session import new_run_folder, unique_name
from kopeck.sources.delimited import read_text_csv, write_single_csv
from kopeck.sources.tables import TableFolder
from kopeck.sources.warehouse import Warehouse

DEFAULT_DAY = dt.date(2018, 1, 31)
DEFAULT_REPORT_DATE = dt.date(2018, 1, 1)
DEFAULT_ACCOUNT_SNAPSHOT = dt.date(2018, 6, 30)


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    """A fresh, empty warehouse in the shared folder with its own database names."""
    return Warehouse(spark, new_run_folder(spark, label), unique_name("kw"))


def posting_date_range(postings: DataFrame) -> tuple[dt.date, dt.date]:
    row = postings.agg(F.min("oper_date"), F.max("oper_date")).first()
    return row[0], row[1]


# ----------------------------------------------------------------- turnover
def account_turnover_day(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """One day of the turnover mart."""
    t, d = TableFolder(spark, sf_dir), as_date(d)
    return daily_turnover(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d, d, d)


def turnover_backfill(
    spark: SparkSession, sf_dir: str, a: str | dt.date = "2018-01-01", b: str | dt.date = "2018-01-31"
) -> DataFrame:
    """Turnover for every day of [a, b] in one pass over the postings, stored in the mart."""
    t, a, b = TableFolder(spark, sf_dir), as_date(a), as_date(b)
    rows = daily_turnover(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d, a, b)
    wh = new_warehouse(spark)
    store_turnover(wh, rows, a, b)
    return wh.read_months("dm_account_turnover_f", a, b)


def turnover_full_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole turnover mart rebuilt from every posting, replacing the old mart."""
    t = TableFolder(spark, sf_dir)
    first, last = posting_date_range(t.ft_posting_f)
    rows = daily_turnover(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d, first, last)
    wh = new_warehouse(spark)
    wh.replace_all("dm_account_turnover_f", rows)
    return wh.read("dm_account_turnover_f")


def postings_in_roubles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every posting leg valued with the version and rate valid on its own date."""
    t = TableFolder(spark, sf_dir)
    first, last = posting_date_range(t.ft_posting_f)
    return _postings_in_roubles(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d, first, last)


def turnover_valuation_issues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Turnover that the mart misstates because a version or rate is missing or matches more than once."""
    t = TableFolder(spark, sf_dir)
    return valuation_issues(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d, *posting_date_range(t.ft_posting_f))


def active_accounts_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct accounts with postings in every range of months."""
    return active_accounts(TableFolder(spark, sf_dir).ft_posting_f)


# ----------------------------------------------------------------- Form 101
def _f101_tables(spark: SparkSession, sf_dir: str, dates: list[dt.date]) -> list[DataFrame]:
    """What Form 101 is made from: dimensions, balances, rates and the turnover of the months."""
    t = TableFolder(spark, sf_dir)
    months = sorted({month_start(x) for x in dates})
    turnover = daily_turnover(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d, months[0], month_end(months[-1]))
    return [t.md_account_d, t.md_currency_d, t.md_ledger_account_s, t.ft_balance_f, t.md_exchange_rate_d, turnover]


def _f101_detail(spark: SparkSession, sf_dir: str, dates: list[dt.date]) -> DataFrame:
    return f101.form101_detail(*_f101_tables(spark, sf_dir, dates), dates)


def f101_report(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Form 101 for the month of d, stored in the Form 101 mart (replacing that period)."""
    d = as_date(d)
    rows = f101_rows(spark, sf_dir, d)
    wh = new_warehouse(spark)
    store_form101(wh, rows, [month_start(d)])
    return wh.read("dm_f101_round_f").where(F.col("date_from") == F.lit(month_start(d)))


def f101_rows(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE, literal: bool = False) -> DataFrame:
    """Form 101 rows for the month of d, without storing them."""
    dates = [as_date(d)]
    return f101.form101(*_f101_tables(spark, sf_dir, dates), dates, literal=literal)


def f101_report_literal(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Form 101 as the original procedure computed it (balances counted per turnover day)."""
    return f101_rows(spark, sf_dir, d, literal=True)


def f101_opening_balance(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    return f101_rows(spark, sf_dir, d).select(*F101_COLUMNS[:8])


def f101_period_turnover(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    return f101_rows(spark, sf_dir, d).select(*F101_COLUMNS[:5], *F101_COLUMNS[8:14])


def f101_closing_balance(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    return f101_rows(spark, sf_dir, d).select(*F101_COLUMNS[:5], *F101_COLUMNS[14:])


def f101_multi_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form 101 for every month of the posting history, in one plan, stored per period."""
    t = TableFolder(spark, sf_dir)
    first, last = posting_date_range(t.ft_posting_f)
    months = months_between(first, last)
    rows = f101.form101(*_f101_tables(spark, sf_dir, months), months)
    wh = new_warehouse(spark)
    store_form101(wh, rows, months)
    return wh.read("dm_f101_round_f")


def f101_balance_continuity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form 101 groups whose balances don't follow from the month before.

    Opening balances come from the balance snapshots, not from the previous
    report, so a difference points at missing balances or postings. Balances are
    compared per currency and in that currency, so a new exchange rate makes no
    difference. A group that only one of the two months holds is compared with
    a missing balance.
    """
    t = TableFolder(spark, sf_dir)
    first, last = posting_date_range(t.ft_posting_f)
    months = months_between(first, last)
    return f101.balance_continuity(_f101_detail(spark, sf_dir, months), t.ft_posting_f, months)


def f101_account_detail(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """The account rows behind each Form 101 group."""
    return _f101_detail(spark, sf_dir, [as_date(d)]).select(
        "date_from",
        "account_rk",
        "chapter",
        "num_sc",
        "a_p",
        "currency_code",
        "is_rouble",
        "balance_in",
        "reduced_cource",
        "turn_deb",
        "turn_cre",
    )


def f101_mode_difference(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Groups where the original double counting changes the opening or closing total."""
    both = f101.form101_both_modes(_f101_detail(spark, sf_dir, [as_date(d)]))

    def m(c: str):
        return F.col(c).cast(MART_MEASURE)

    out = both.select(
        "date_from",
        "chapter",
        "num_sc",
        F.col("a_p").cast(MART_MEASURE).alias("a_p"),
        m("bal_in_total").alias("bal_in_total"),
        m("literal_bal_in_total").alias("literal_bal_in_total"),
        m("bal_out_total").alias("bal_out_total"),
        m("literal_bal_out_total").alias("literal_bal_out_total"),
        F.col("active_days").cast("bigint").alias("active_days"),
    )
    return out.where(
        ~F.col("bal_in_total").eqNullSafe(F.col("literal_bal_in_total"))
        | ~F.col("bal_out_total").eqNullSafe(F.col("literal_bal_out_total"))
    )


def f101_excluded_accounts(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Account versions valid on d that Form 101 leaves out, with the reason."""
    t, d = TableFolder(spark, sf_dir), as_date(d)
    acc = rows_valid_on(t.md_account_d, d, "data_actual_date", "data_actual_end_date").select(
        "account_rk", "data_actual_date", "currency_rk", F.substring("account_number", 1, 5).alias("num_sc")
    )
    led = (
        rows_valid_on(t.md_ledger_account_s, d, "start_date", "end_date")
        .select(F.col("ledger_account").cast("string").alias("num_sc"))
        .distinct()
    )
    cur = rows_valid_on(t.md_currency_d, d, "data_actual_date", "data_actual_end_date").select("currency_rk").distinct()
    no_ledger = acc.join(led, "num_sc", "left_anti").withColumn("reason", F.lit("no_ledger"))
    no_currency = (
        acc.join(led, "num_sc", "left_semi")
        .join(cur, "currency_rk", "left_anti")
        .withColumn("reason", F.lit("no_currency"))
    )
    return no_ledger.unionByName(no_currency).select("account_rk", "data_actual_date", "num_sc", "reason")


# --------------------------------------------------------------- dimensions
def accounts_valid_on(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_ACCOUNT_SNAPSHOT) -> DataFrame:
    t = TableFolder(spark, sf_dir)
    return rows_valid_on(t.md_account_d, as_date(d), "data_actual_date", "data_actual_end_date")


# ----------------------------------------------------------------- extracts
def collapse_posting_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = TableFolder(spark, sf_dir)
    return ex.collapse_postings(ex.accepted(ex.parse_posting_extract(t.posting_extract), "posting_extract"))


def dedupe_rate_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = TableFolder(spark, sf_dir)
    return ex.dedupe_rates(ex.accepted(ex.parse_rate_extract(t.rate_extract), "rate_extract"))


def _rejects(spark: SparkSession, sf_dir: str, extract: str) -> DataFrame:
    return ex.rejected(ex.PARSERS[extract](TableFolder(spark, sf_dir).read(extract)))


def reject_posting_extract_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rejects(spark, sf_dir, "posting_extract")


def reject_balance_extract_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rejects(spark, sf_dir, "balance_extract")


def reject_account_extract_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rejects(spark, sf_dir, "account_extract")


def reject_rate_extract_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rejects(spark, sf_dir, "rate_extract")


# --------------------------------------------------------------------- loads
def _load_extract(spark: SparkSession, sf_dir: str, extract: str) -> DataFrame:
    """The target table after the load of an extract, whose changed months are stored in a new warehouse."""
    from kopeck.plans.audit import AuditLog
    from kopeck.plans.loads import load_one

    t = TableFolder(spark, sf_dir)
    target = t.read(EXTRACT_TARGETS[extract])
    wh = new_warehouse(spark)
    result = load_one(wh, extract, t.read(extract), AuditLog(wh), source=target)
    if result.status != "ok":
        raise RuntimeError(result.error)
    return wh.over(EXTRACT_TARGETS[extract], target)


def load_posting_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The posting table after upserting the cleaned, summed posting extract."""
    return _load_extract(spark, sf_dir, "posting_extract")


def load_balance_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The balance table after upserting the cleaned balance extract (fails on repeated keys)."""
    return _load_extract(spark, sf_dir, "balance_extract")


def load_account_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The account table after upserting the validated account-version extract."""
    return _load_extract(spark, sf_dir, "account_extract")


def load_rate_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rate table after upserting the de-duplicated rate extract."""
    return _load_extract(spark, sf_dir, "rate_extract")


def posting_upsert_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each key of the cleaned posting batch classed as insert, update or same."""
    t = TableFolder(spark, sf_dir)
    batch = collapse_posting_extract(spark, sf_dir)
    return classify_changes(
        batch, t.ft_posting_f, ["oper_date", "credit_account_rk", "debet_account_rk"], ["credit_amount", "debet_amount"]
    )


def upsert_affected_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Months of the posting table that the posting load rewrites, with change counts."""
    return changes_by_month(posting_upsert_changes(spark, sf_dir), "oper_date")


# ------------------------------------------------------------------ quality
KEYS = {name: list(CONTRACTS[name].key) for name in DETAIL_TABLES}


def check_primary_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key values held more than once, in the detail tables and the accepted extract lines."""
    t = TableFolder(spark, sf_dir)
    parts = [repeated_keys(t.read(name), name, key) for name, key in KEYS.items()]
    for extract, target in EXTRACT_TARGETS.items():
        good = ex.accepted(ex.PARSERS[extract](t.read(extract)), extract)
        parts.append(repeated_keys(good, extract, KEYS[target]))
    return _union(parts)


def check_required_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULLs in required columns and over-long text in the detail tables."""
    t = TableFolder(spark, sf_dir)
    parts = []
    for name in DETAIL_TABLES:
        c = CONTRACTS[name]
        parts.append(required_and_length(t.read(name), name, c.required, c.limits))
    return _union(parts)


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """References to accounts and currencies that do not exist (dates ignored)."""
    t = TableFolder(spark, sf_dir)
    acc, cur = t.md_account_d, t.md_currency_d
    checks = [
        (t.ft_posting_f, "ft_posting_f.credit_account_rk", "credit_account_rk", acc, "account_rk"),
        (t.ft_posting_f, "ft_posting_f.debet_account_rk", "debet_account_rk", acc, "account_rk"),
        (t.ft_balance_f, "ft_balance_f.account_rk", "account_rk", acc, "account_rk"),
        (t.ft_balance_f, "ft_balance_f.currency_rk", "currency_rk", cur, "currency_rk"),
        (t.md_account_d, "md_account_d.currency_rk", "currency_rk", cur, "currency_rk"),
        (t.md_exchange_rate_d, "md_exchange_rate_d.currency_rk", "currency_rk", cur, "currency_rk"),
    ]
    return _union([missing_references(*c) for c in checks])


PROFILED_TABLES = [
    "posting_extract",
    "balance_extract",
    "account_extract",
    "rate_extract",
    "ft_posting_f",
    "ft_balance_f",
    "md_account_d",
    "md_currency_d",
    "md_exchange_rate_d",
    "md_ledger_account_s",
    "athletes",
    "disciplines",
]


def profile_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Profile of one table; extracts leave their IDX column out of the repeated-row count."""
    df = TableFolder(spark, sf_dir).read(table)
    ignore = ["IDX"] if table in EXTRACT_TARGETS else []
    return profile(df, table, ignore)


def profile_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profiles of all twelve input tables, one report per table."""
    return _union([profile_table(spark, sf_dir, name) for name in PROFILED_TABLES])


def profile_key_cardinality_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct-count estimates (about 1% standard error) for the posting table and extract."""
    t = TableFolder(spark, sf_dir)
    return approx_cardinality(t.ft_posting_f, "ft_posting_f").unionByName(
        approx_cardinality(t.posting_extract, "posting_extract")
    )


def account_version_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Account versions that overlap the next version or leave a gap before it."""
    t = TableFolder(spark, sf_dir)
    return version_gaps_and_overlaps(t.md_account_d, "account_rk", "data_actual_date", "data_actual_end_date")


def rate_version_issues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which a currency has no valid rate or several."""
    t = TableFolder(spark, sf_dir)
    return days_without_single_version(t.md_exchange_rate_d, "currency_rk", "data_actual_date", "data_actual_end_date")


EXTRACT_DATE_COLUMNS = {
    "posting_extract": ["OPER_DATE"],
    "balance_extract": ["ON_DATE"],
    "account_extract": ["DATA_ACTUAL_DATE", "DATA_ACTUAL_END_DATE"],
    "rate_extract": ["DATA_ACTUAL_DATE", "DATA_ACTUAL_END_DATE"],
}


def extract_date_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct date text of the extracts, what it parses to and which rule matched."""
    t = TableFolder(spark, sf_dir)
    parts = []
    for extract, cols in EXTRACT_DATE_COLUMNS.items():
        cells = t.read(extract).select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in cols]))
        )
        parts.append(cells.select(F.lit(extract).alias("table_name"), "column_name", F.coalesce(trimmed("raw"), F.lit("")).alias("date_text")))
    texts = _union(parts).groupBy("table_name", "column_name", "date_text").agg(F.count(F.lit(1)).alias("lines"))
    rule = parse_date_rule(F.col("date_text"))
    return texts.select("table_name", "column_name", "date_text", "lines", rule.getField("date").alias("parsed"), rule.getField("rule").alias("date_format"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------- categories
def discipline_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Athlete entries per discipline as written, saved as Parquet and read back."""
    folder = new_run_folder(spark, "discipline_counts")
    category_counts(TableFolder(spark, sf_dir).athletes, "Discipline").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def lookup_category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lookup rows with the counts of every matching lower-cased spelling (0 without one)."""
    t = TableFolder(spark, sf_dir)
    counts = discipline_counts(spark, sf_dir)
    folder = new_run_folder(spark, "lookup_counts")
    attach_counts(t.disciplines, counts, "discipline", "Discipline").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def discipline_counts_folded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per lookup row, counting athletes with case folded before counting."""
    t = TableFolder(spark, sf_dir)
    return folded_counts(t.disciplines, t.athletes, "discipline", "Discipline")


def discipline_lookup_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lookup list saved as one tab-separated file with a header, and read back."""
    folder = new_run_folder(spark, "disciplines_tsv")
    write_single_csv(TableFolder(spark, sf_dir).disciplines, folder, sep="\t")
    return read_text_csv(spark, folder, sep="\t", schema="row_id bigint, discipline string, season string", keep_empty=True)


# ---------------------------------------------------------------- transfers
def f101_export_csv(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Form 101 exported to one headed CSV file, read back as text."""
    from kopeck.plans.audit import AuditLog
    from kopeck.plans.transfer import export_csv, read_export

    rows = f101_report(spark, sf_dir, d)
    folder = new_run_folder(spark, "f101_export")
    wh = new_warehouse(spark)
    export_csv(rows, folder, AuditLog(wh))
    return read_export(spark, folder)


def f101_import_copy(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """The copy table after appending the exported Form 101 file with exact types."""
    from kopeck.plans.audit import AuditLog
    from kopeck.plans.transfer import export_csv, import_csv

    rows = f101_report(spark, sf_dir, d)
    folder = new_run_folder(spark, "f101_export")
    wh = new_warehouse(spark)
    audit = AuditLog(wh)
    export_csv(rows, folder, audit)
    return import_csv(wh, folder, audit)


def f101_copy_via_jdbc(
    spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE, url: str | None = None
) -> DataFrame:
    """Form 101 copied into a database table over JDBC and read back.

    Without ``url`` the database is an in-memory Derby database private to
    this Spark process.
    """
    from kopeck.plans.transfer import copy_via_jdbc
    from kopeck.sources.jdbc import derby_memory_url

    rows = f101_report(spark, sf_dir, d)
    return copy_via_jdbc(rows, url or derby_memory_url(unique_name("f101")), "DM_F101_ROUND_F")


def turnover_in_database(
    spark: SparkSession, sf_dir: str, month: str | dt.date = "2018-01-01", url: str | None = None
) -> DataFrame:
    """A month's daily turnover in a database table, brought up to date and read back by several tasks.

    The table first holds the turnover up to the middle of the month. An upsert then
    adds the days since and renews the others. ``url`` is as in ``f101_copy_via_jdbc``.
    """
    from kopeck.sources import jdbc

    first, last = month_start(as_date(month)), month_end(as_date(month))
    t = TableFolder(spark, sf_dir)
    url = url or jdbc.derby_memory_url(unique_name("turnover"))
    mart = daily_turnover(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d, first, last).checkpoint()
    types = ", ".join(f"{n} {kind.upper()}" for n, kind in CONTRACTS["dm_account_turnover_f"].types.items() if "decimal" in kind)
    table = "DM_ACCOUNT_TURNOVER_F"
    jdbc.write_table(mart.where(F.col("oper_date") < F.lit(first + dt.timedelta(14))), url, table, types)
    jdbc.upsert_table(mart, url, table, ["oper_date", "account_rk"], types)
    return jdbc.read_table(spark, url, table, split_by="account_rk")


# -------------------------------------------------------------- marts, DDL
def refresh_marts(spark: SparkSession, sf_dir: str, month: str | dt.date = "2018-01-01") -> DataFrame:
    """Replace one month of the turnover mart, then that month's Form 101; returns the Form 101 rows."""
    from kopeck.plans.marts import refresh_month

    wh = new_warehouse(spark)
    return refresh_month(wh, as_date(month), detail=TableFolder(spark, sf_dir))


def create_warehouse_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the detail, mart and log layers with their typed, partitioned tables."""
    return new_warehouse(spark).create()


def reset_warehouse_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill a warehouse from the detail tables, then empty every table; returns row counts after."""
    t = TableFolder(spark, sf_dir)
    wh = new_warehouse(spark)
    wh.create()
    before = {}
    for name in DETAIL_TABLES:
        wh.import_table(name, t.read(name))
        before[name] = wh.read(name).count()
    wh.truncate()
    rows = [(name, before.get(name, 0), wh.read(name).count()) for name in CONTRACTS]
    wh.drop()
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


# -------------------------------------------------------------- directories
def _upsert_directory(spark: SparkSession, sf_dir: str, delivery: str, target: str) -> DataFrame:
    from kopeck.plans.audit import AuditLog
    from kopeck.plans.loads import upsert_directory

    t = TableFolder(spark, sf_dir)
    wh = new_warehouse(spark)
    wh.import_table(target, t.read(target))
    result = upsert_directory(wh, target, t.read(delivery), AuditLog(wh))
    if result.status != "ok":
        raise RuntimeError(result.error)
    return wh.read(target)


def upsert_currency_directory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The currency table after its next delivery, without the lines that don't fit."""
    return _upsert_directory(spark, sf_dir, "currency_extract", "md_currency_d")


def upsert_ledger_directory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chart of accounts after its next delivery, without the lines that don't fit."""
    return _upsert_directory(spark, sf_dir, "ledger_extract", "md_ledger_account_s")


def reject_directory_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of both directory deliveries that don't fit their table, with the column and reason."""
    t = TableFolder(spark, sf_dir)

    def faults(delivery: str, table: str) -> DataFrame:
        lines = parse_directory(t.read(delivery), table).where("reason is not null")
        return lines.select(F.lit(delivery).alias("table_name"), "IDX", "column_name", "reason")

    return faults("currency_extract", "md_currency_d").unionByName(faults("ledger_extract", "md_ledger_account_s"))


def f101_subtotals(spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Form 101 added up by first-order account, by chapter and for the whole bank."""
    return f101.subtotals(f101_rows(spark, sf_dir, d))


def f101_literal_vs_default_by_account(
    spark: SparkSession, sf_dir: str, d: str | dt.date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """How much the original Form 101 procedure overcounts each account."""
    return f101.overcounted_accounts(_f101_detail(spark, sf_dir, [as_date(d)]))


def account_daily_balances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The closing balance of every account on each day it moved."""
    t = TableFolder(spark, sf_dir)
    return daily_balances(t.ft_posting_f, t.ft_balance_f, t.md_account_d)


# ------------------------------------------------------------ chained loads
def load_posting_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The posting table after a backlog of deliveries, of which later ones correct earlier ones."""
    from kopeck.plans.audit import AuditLog
    from kopeck.plans.loads import load_deliveries

    t = TableFolder(spark, sf_dir)
    wh = new_warehouse(spark)
    load_deliveries(wh, t.read("posting_delivery"), AuditLog(wh), source=t.ft_posting_f)
    return wh.over("ft_posting_f", t.ft_posting_f)


def withdraw_posting_delivery(spark: SparkSession, sf_dir: str, n: int = 7) -> DataFrame:
    """The postings that change when delivery ``n`` is taken back after all deliveries were loaded."""
    from kopeck.plans.audit import AuditLog
    from kopeck.plans.corrections import withdraw_delivery
    from kopeck.plans.loads import load_deliveries

    t = TableFolder(spark, sf_dir)
    wh = new_warehouse(spark)
    audit = AuditLog(wh)
    load_deliveries(wh, t.read("posting_delivery"), audit, source=t.ft_posting_f)
    return withdraw_delivery(wh, t.read("posting_delivery"), n, audit, before=t.ft_posting_f)


def extracts_to_f101(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form 101 for every month, after loading all extracts and rebuilding both marts."""
    from kopeck.plans.audit import AuditLog
    from kopeck.plans.loads import load_and_report

    wh = new_warehouse(spark)
    return load_and_report(wh, TableFolder(spark, sf_dir), AuditLog(wh))


def _with_current_marts(spark: SparkSession, t: TableFolder) -> Warehouse:
    """A warehouse whose marts cover the whole posting history of ``t``."""
    wh = new_warehouse(spark)
    first, last = posting_date_range(t.ft_posting_f)
    wh.replace_all("dm_account_turnover_f", daily_turnover(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d, first, last))
    rebuild_form101(wh, months_between(first, last), detail=t)
    return wh


def refresh_marts_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The turnover rows that the next load adds or changes, after renewing only them and their months' Form 101."""
    from kopeck.plans.audit import AuditLog
    from kopeck.plans.loads import load_and_refresh

    t = TableFolder(spark, sf_dir)
    wh = _with_current_marts(spark, t)
    return load_and_refresh(wh, t, AuditLog(wh)).select("oper_date", "account_rk", "change", *TURNOVER_COLUMNS[2:])


def f101_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every Form 101 figure of a reported month that the next load changes, with its old and new value."""
    from kopeck.plans.audit import AuditLog
    from kopeck.plans.loads import load_and_refresh

    t = TableFolder(spark, sf_dir)
    wh = _with_current_marts(spark, t)
    reported = wh.read("dm_f101_round_f")
    load_and_refresh(wh, t, AuditLog(wh))
    first, last = posting_date_range(t.ft_posting_f)
    return f101.restatements(reported, wh.read_months("dm_f101_round_f", month_start(first), last))
