"""The detail tables that hold several kinds of rows, split into one feed per kind."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.plans.insurance.details import DetailFeeds


@dataclass(frozen=True)
class DetailTables:
    """``policy_detail``, ``card_detail`` and ``code_list`` of one table folder."""

    spark: SparkSession
    root: str

    def _rows(self, table: str, code: str, kind: str, *columns: str) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.root.rstrip('/')}/{table}.parquet")
        return rows.where(F.col(code) == kind).selectExpr(*columns)

    def policies(self, kind: str, *columns: str) -> DataFrame:
        return self._rows("policy_detail", "detail_cd", kind, *columns)

    def codes(self, kind: str, *columns: str) -> DataFrame:
        return self._rows("code_list", "list_cd", kind, *columns)

    def feeds(self) -> DetailFeeds:
        """Every feed that the policy fact reads."""
        home = ("house_ins_type", "region_ins_reality", "flg_liability", "package_type", "flg_pool")
        return DetailFeeds(
            travel=self.policies("TRAVEL", "cpz", "ins_territory", "risk_type", "luggage_ins_amt", "variant"),
            travellers=self.policies("TRAVELLER", "cpz", "osobavztah", "kod_rc"),
            homes=self.policies("HOME", "cpz", *home),
            areas=self.policies("AREA", "cpz", "popis", "m2"),
            postcodes=self.codes("ZIP", "zip", "code_municipality"),
            regions=self.codes("MUNICIPALITY", "kod_obce", "nazov_oblasti"),
            reminders=self.policies("REMINDER", "cpz AS kod_cislo_zmluvy", "d_tlac_upom", "typ_upom", "dlzne_poistne"),
        )

    def life_persons(self) -> DataFrame:
        return self.policies("PERSON", "cpz", "person_type", "sex", "ni_number", "customerid")

    def cards(self) -> DataFrame:
        return self._rows("card_detail", "detail_cd", "CARD", "month_id", "card_id", "account_owner", "prod_id_card")

    def card_services(self) -> DataFrame:
        return self._rows("card_detail", "detail_cd", "SERVICE", "card_id", "prod_id", "card_svc_start_dt", "card_svc_end_dt")

    def product_names(self) -> DataFrame:
        return self.codes("NAME", "prod_id", "prod_nm_cz", "start_dt AS prod_nm_start_dt", "end_dt AS prod_nm_end_dt")

    def product_parents(self) -> DataFrame:
        return self.codes("PARENT", "prod_id", "child_prod_id", "start_dt AS prod_hier_start_dt", "end_dt AS prod_hier_end_dt")
