"""Declared contracts of the warehouse tables.

Each table has one contract: its columns and Spark types, its key, the
columns that must be filled, the length limits of its text columns, and the
date column whose calendar month partitions it on disk. Loads cast to these
types once; the quality checks read the same declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MART_MEASURE = "decimal(23,8)"

_SIMPLE_TYPES = {
    "date": DateType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
}


def spark_type(name: str) -> DataType:
    """Spark type for a simple type name such as 'bigint' or 'decimal(19,2)'."""
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


def parse_columns(ddl: str) -> list[tuple[str, str]]:
    """Split 'a date, b decimal(19,2)' into [('a', 'date'), ('b', 'decimal(19,2)')]."""
    return [(m.group(1), m.group(2)) for m in re.finditer(r"(\w+)\s+(decimal\(\d+,\d+\)|\w+)", ddl)]


@dataclass(frozen=True)
class TableContract:
    name: str
    layer: str
    ddl: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    limits: dict[str, int] = field(default_factory=dict)
    period_column: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, spark_type(t), True) for n, t in parse_columns(self.ddl)])

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in parse_columns(self.ddl)]

    @property
    def types(self) -> dict[str, str]:
        return dict(parse_columns(self.ddl))


_F101_COLUMNS = (
    "date_from date, date_to date, chapter string, num_sc string, a_p decimal(23,8), "
    "bal_in_rub decimal(23,8), bal_in_curr decimal(23,8), bal_in_total decimal(23,8), "
    "turn_deb_rub decimal(23,8), turn_deb_curr decimal(23,8), turn_deb_total decimal(23,8), "
    "turn_cre_rub decimal(23,8), turn_cre_curr decimal(23,8), turn_cre_total decimal(23,8), "
    "bal_out_rub decimal(23,8), bal_out_curr decimal(23,8), bal_out_total decimal(23,8)"
)

_LEDGER_LIMITS = {
    "chapter": 1,
    "chapter_name": 16,
    "section_name": 22,
    "subsection_name": 21,
    "ledger1_account_name": 47,
    "ledger_account_name": 153,
    "characteristic": 1,
    "pair_account": 5,
    "min_term": 1,
    "min_term_measure": 1,
    "max_term": 1,
    "max_term_measure": 1,
    "ledger_acc_full_name_translit": 1,
    "is_revaluation": 1,
    "is_correct": 1,
}

CONTRACTS: dict[str, TableContract] = {
    c.name: c
    for c in [
        TableContract(
            "ft_balance_f",
            "ds",
            "on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(19,2)",
            key=("on_date", "account_rk"),
            required=("on_date", "account_rk"),
            period_column="on_date",
        ),
        TableContract(
            "ft_posting_f",
            "ds",
            "oper_date date, credit_account_rk bigint, debet_account_rk bigint, "
            "credit_amount decimal(19,2), debet_amount decimal(19,2)",
            key=("oper_date", "credit_account_rk", "debet_account_rk"),
            required=("oper_date", "credit_account_rk", "debet_account_rk"),
            period_column="oper_date",
        ),
        TableContract(
            "md_account_d",
            "ds",
            "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
            "char_type string, currency_rk bigint, currency_code string",
            key=("data_actual_date", "account_rk"),
            required=(
                "data_actual_date",
                "data_actual_end_date",
                "account_rk",
                "account_number",
                "char_type",
                "currency_rk",
                "currency_code",
            ),
            limits={"account_number": 20, "char_type": 1, "currency_code": 3},
            period_column="data_actual_date",
        ),
        TableContract(
            "md_currency_d",
            "ds",
            "currency_rk bigint, data_actual_date date, data_actual_end_date date, currency_code string, "
            "code_iso_char string",
            key=("currency_rk", "data_actual_date"),
            required=("currency_rk", "data_actual_date"),
            limits={"currency_code": 3, "code_iso_char": 3},
        ),
        TableContract(
            "md_exchange_rate_d",
            "ds",
            "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(14,8), "
            "code_iso_num string",
            key=("data_actual_date", "currency_rk"),
            required=("data_actual_date", "currency_rk"),
            limits={"code_iso_num": 3},
            period_column="data_actual_date",
        ),
        TableContract(
            "md_ledger_account_s",
            "ds",
            "chapter string, chapter_name string, section_number int, section_name string, "
            "subsection_name string, ledger1_account int, ledger1_account_name string, ledger_account int, "
            "ledger_account_name string, characteristic string, is_resident int, is_reserve int, "
            "is_reserved int, is_loan int, is_reserved_assets int, is_overdue int, is_interest int, "
            "pair_account string, start_date date, end_date date, is_rub_only int, min_term string, "
            "min_term_measure string, max_term string, max_term_measure string, "
            "ledger_acc_full_name_translit string, is_revaluation string, is_correct string",
            key=("ledger_account", "start_date"),
            required=("ledger_account", "start_date"),
            limits=_LEDGER_LIMITS,
        ),
        TableContract(
            "dm_account_turnover_f",
            "dm",
            "oper_date date, account_rk bigint, cre_amt_t_rub decimal(23,8), cre_amt_rub decimal(23,8), "
            "deb_amt_t_rub decimal(23,8), deb_amt_rub decimal(23,8)",
            required=("oper_date", "account_rk"),
            period_column="oper_date",
        ),
        TableContract("dm_f101_round_f", "dm", _F101_COLUMNS, limits={"chapter": 1, "num_sc": 5},
                      period_column="date_from"),
        TableContract("dm_f101_round_f_v2", "dm", _F101_COLUMNS, limits={"chapter": 1, "num_sc": 5},
                      period_column="date_from"),
        TableContract(
            "logs_events",
            "logs",
            "run_id string, scope string, table_name string, action_type string, action_date timestamp, "
            "detail string",
        ),
        TableContract(
            "load_rejects",
            "logs",
            "run_id string, table_name string, IDX bigint, column_name string, reason string, key_text string, "
            "delivery_no bigint",
        ),
    ]
}

DETAIL_TABLES = [name for name, c in CONTRACTS.items() if c.layer == "ds"]

# The raw extracts: each maps its upper-case text columns onto a detail table.
EXTRACT_TARGETS = {
    "posting_extract": "ft_posting_f",
    "balance_extract": "ft_balance_f",
    "account_extract": "md_account_d",
    "rate_extract": "md_exchange_rate_d",
}

F101_COLUMNS = CONTRACTS["dm_f101_round_f"].columns
TURNOVER_COLUMNS = CONTRACTS["dm_account_turnover_f"].columns
