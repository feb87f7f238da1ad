"""Declared schemas of the twelve raw warehouse tables.

Every table is read with its declared schema; a stored file whose columns or
types differ is rejected (see ``catalog.read_table``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "party": _schema(
        ("party_id", LongType()),
        ("src_syst_cd", IntegerType()),
        ("party_subtp_cd", IntegerType()),
        ("party_src_val", StringType()),
    ),
    "party_rltd": _schema(
        ("party_id", LongType()),
        ("child_party_id", LongType()),
        ("party_rltd_rsn_cd", IntegerType()),
        ("party_rltd_start_dt", DateType()),
        ("party_rltd_end_dt", DateType()),
    ),
    "party_indiv": _schema(
        ("party_id", LongType()),
        ("party_indiv_rc", StringType()),
        ("party_indiv_start_dt", DateType()),
        ("party_indiv_end_dt", DateType()),
        ("party_indiv_close_dt", DateType()),
    ),
    "party_cont": _schema(
        ("party_id", LongType()),
        ("cont_id", LongType()),
        ("party_role_cd", IntegerType()),
        ("party_cont_start_dt", DateType()),
        ("party_cont_end_dt", DateType()),
    ),
    "cont": _schema(
        ("cont_id", LongType()),
        ("cont_acct", StringType()),
        ("cont_type_cd", IntegerType()),
        ("cont_single_acct_in", StringType()),
        ("src_syst_cd", IntegerType()),
    ),
    "cont_rltd": _schema(
        ("cont_id", LongType()),
        ("child_cont_id", LongType()),
        ("etl_src_syst_cd", IntegerType()),
        ("cont_rltd_rsn_cd", IntegerType()),
    ),
    "cont_gen": _schema(
        ("cont_id", LongType()),
        ("cont_gen_sign_dt", DateType()),
        ("cont_gen_open_dt", DateType()),
        ("cont_gen_matur_dt", DateType()),
        ("prod_id", LongType()),
        ("cont_stat_type_cd", IntegerType()),
        ("cont_stat_type_ds", StringType()),
        ("cont_stat_start_dt", DateType()),
        ("cont_gen_start_dt", DateType()),
        ("cont_gen_end_dt", DateType()),
    ),
    "cont_val": _schema(
        ("cont_id", LongType()),
        ("meas_cd", IntegerType()),
        ("cont_val_am", MONEY),
        ("cont_val_dt", DateType()),
        ("cont_val_start_dt", DateType()),
        ("cont_val_end_dt", DateType()),
    ),
    "prod_category": _schema(
        ("prod_id", LongType()),
        ("prod_src_val", StringType()),
        ("prod_type_cd", IntegerType()),
        ("src_syst_cd", IntegerType()),
        ("src_syst_dsc", StringType()),
        ("prod_dsc", StringType()),
        ("lvl2_category", IntegerType()),
        ("lvl3_category", IntegerType()),
        ("lvl4_category", IntegerType()),
    ),
    "claim_feed": _schema(
        ("cpz", StringType()),
        ("d_vzniku_pu", StringType()),
        ("dat_hlasenia_pu", StringType()),
        ("d_revidacie", StringType()),
        ("plnenie", MONEY),
        ("likvidny", StringType()),
        ("typ_pu_popis", StringType()),
        ("load_ts", TimestampNTZType()),
    ),
    "cancel_feed": _schema(
        ("kod_cislo_zmluvy", StringType()),
        ("d_storna", StringType()),
        ("feed_cd", StringType()),
        ("load_ts", TimestampNTZType()),
    ),
    "client_base": _schema(
        ("month_id", IntegerType()),
        ("customerid", LongType()),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)
