"""The detail feeds' rules on a few made-up policies, homes, persons and cards."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as M

from pyspark.sql import functions as F
from tiny import OPEN, SINCE

from vantage.config import RunDates
from vantage.plans.insurance import codes as K
from vantage.plans.insurance import details as Dt
from vantage.plans.insurance.facts import all_facts, card_cover_facts, conform

D = RunDates()


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_travel_rows_are_distinct_but_not_merged(spark):
    columns = "cpz string, ins_territory string, risk_type string, luggage_ins_amt decimal(18,2), variant string, extra int"
    europe, loud = ("1", "Európa", None, M(5), "Standard"), ("1", "EURÓPA", None, M(5), "Standard")
    travel = spark.createDataFrame([(*europe, 1), (*europe, 2), (*loud, 1)], columns)
    assert rows(Dt.travel_details(travel)) == sorted([europe, loud], key=str)
    flags = Dt.travel_flags(travel)
    assert rows(flags, "travel_ins_europe", "travel_ins_luggage_amt") == [(0, M("5.00")), (1, M("5.00"))]


def test_insured_persons_by_age(spark):
    people = [
        ("Poistený", "1201011234"), ("Poistený", "0701011234"), ("Poistený", "120101123"), ("Poistený", "500101123"),
        ("Poistený", None), ("poistený", "1201011234"), ("Poistený ", "1201011234"), (None, None),
    ]
    counts = Dt.insured_person_counts(spark.createDataFrame([("1", *p) for p in people], "cpz string, osobavztah string, kod_rc string"), D)
    # Aged 12, 17, 12 with a number too short for a child, 74, and unknown.
    assert rows(counts) == [("1", 5, 2, 1, 1, 1)]


def test_homes_and_their_regions(spark):
    names = ["Západné Slovensko", "Stredné Slovensko", "Východné Slovensko", "Bratislavský kraj", None]
    homes = [(str(i), 1, str(i), 1, "p", 0) for i in range(6)]
    homes = spark.createDataFrame(homes, "cpz string, house_ins_type int, region_ins_reality string, flg_liability int, package_type string, flg_pool int")
    codes = spark.createDataFrame([(str(i), f"m{i}") for i in range(5)], "zip string, code_municipality string")
    regions = spark.createDataFrame([(f"m{i}", n) for i, n in enumerate(names)], "kod_obce string, nazov_oblasti string")
    found = rows(Dt.home_region_lookup(homes, codes, regions))
    assert found == [(str(i), *(int(i == j) for j in range(4))) for i in range(6)]
    assert rows(Dt.home_details(homes))[0] == ("0", 1, "0", 1, "p", 0)
    both = rows(Dt.home_flags(homes, codes, regions), "cpz", *(f"household_property_ins_{r}" for r in ("west", "middle", "east", "capital")))
    assert both == found


def test_areas_by_label(spark):
    labels = list(K.AREA_LABELS)
    areas = [("1", label, M(i + 1)) for i, label in enumerate(labels)] + [("1", labels[0], M(9)), ("1", "attic", M(7)), ("2", None, M(1))]
    wide = Dt.home_areas(spark.createDataFrame(areas, "cpz string, popis string, m2 decimal(18,2)")).collect()
    by_policy = {r.cpz: [r[c] for c in K.AREA_LABELS.values()] for r in wide}
    assert by_policy == {"1": [10, *range(2, 19)], "2": [None] * 18}


def test_reminders_of_the_last_month(spark):
    days = ["20240531", "20240601", "20240630", "20240701", "20240631", "", None]
    reminders = spark.createDataFrame([("1", d, "x", M(3)) for d in days], "kod_cislo_zmluvy string, d_tlac_upom string, typ_upom string, dlzne_poistne decimal(18,2)")
    assert rows(Dt.recent_reminders(reminders, D), "d_tlac_upom") == [("20240601",), ("20240630",)]


def test_persons_on_life_policies(spark):
    persons = [
        ("a", "Life Assured", "M", 1), ("a", "Payer", "C", None), ("a", "Payer", "C", None), ("b", "Life Assured", "F", 2),
        ("b", "Payer", "F", 2), ("c", "Life Assured", "F", None), ("c", "Payer", "C", 9), ("d", "LIFE ASSURED", "F", 4),
    ]
    persons = spark.createDataFrame(persons, "cpz string, person_type string, sex string, customerid bigint")
    assert rows(Dt.life_assured_direct(persons)) == [("a", 1), ("b", 2)]
    assert rows(Dt.company_paid_direct(persons)) == [("a", 1)]


def test_cards_are_priced_by_their_tariff(spark):
    day = lambda month: date(2024, month, 1)
    products = [(1, "c1", 16, None), (2, "c2", 136, None), (3, "c3", 1, None), (7, "free", 16, None), (8, "free", 1, 1122)]
    products = spark.createDataFrame(products, "prod_id bigint, prod_src_val string, prod_type_cd int, lvl4_category int")
    names = [(1, "Standard", SINCE, OPEN), (2, "Exclusive", SINCE, OPEN), (3, "Standard", SINCE, OPEN), (2, "Old", SINCE, D.as_of), (9, "Top", SINCE, OPEN)]
    names = spark.createDataFrame(names, "prod_id bigint, prod_nm_cz string, prod_nm_start_dt date, prod_nm_end_dt date")
    parents = [(9, 1, SINCE, OPEN), (9, 2, SINCE, OPEN), (9, 3, SINCE, OPEN), (5, 1, SINCE, OPEN)]
    parents = spark.createDataFrame(parents, "prod_id bigint, child_prod_id bigint, prod_hier_start_dt date, prod_hier_end_dt date")
    spells = [(10, 1, day(1), day(2)), (10, 1, day(5), day(9)), (11, 2, day(1), day(9)), (12, 3, day(1), day(9)), (13, 1, day(1), day(9)), (14, 1, day(1), day(6))]
    spells = spark.createDataFrame(spells, "card_id bigint, prod_id bigint, card_svc_start_dt date, card_svc_end_dt date")
    services = Dt.card_services(spells, products, names, parents, D)
    assert rows(services) == [
        (10, 1, "Standard", day(1), day(9)), (11, 2, "Exclusive", day(1), day(9)), (13, 1, "Standard", day(1), day(9)), (14, 1, "Standard", day(1), day(6)),
    ]

    cards = [(202406, 10, 100, 1), (202406, 11, 101, 1), (202406, 13, 102, 7), (202406, 14, 103, 1), (202405, 10, 100, 1)]
    cards = spark.createDataFrame(cards, "month_id int, card_id bigint, account_owner bigint, prod_id_card bigint")
    prices = [("301", date(2024, 6, 5), M(p)) for p in (10, 10, 20, 30)] + [("301", day(1), M(1)), ("500", date(2024, 6, 5), M(2))]
    staged = spark.createDataFrame(prices, "prod_src_val string, start_dt date, payment_value decimal(18,2)")
    facts = card_cover_facts(cards, services, products, staged, D)
    # Of the instalments 10, 10, 20 and 30, Standard costs the least and Exclusive the third different one.
    assert rows(facts, "customerid", "payment_year") == [(100, M("10.00")), (101, M("30.00")), (102, M("0.00"))]
    policy = conform(facts.withColumn("cont_acct", F.lit("1")))
    assert sorted(r.cont_acct for r in all_facts(policy, facts).collect()) == ["-1"] * 3 + ["1"] * 3
