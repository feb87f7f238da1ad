"""Codes and exact texts of the insurer's warehouse.

Texts are compared byte for byte (case, spaces and diacritics matter), so
they are written here exactly as the source systems deliver them.
"""

from __future__ import annotations

# Source systems.
SRC_INSURER = 790
SRC_MASTER = 1
SRC_BANK = 210

# Party subtypes.
PERSON = 0
COMPANY = 1

# Party-to-party relation reasons.
SAME_PARTY = 4
HOUSEHOLD = 12

# Party roles on contracts.
ROLE_HOLDER = 168
ROLE_PAYER = 170
ROLE_INSURED = 171
ROLE_LIFE_ASSURED = 172

# Contract-to-contract relation reason: the child contract holds the policy number.
CHILD_HOLDS_NUMBER = 71

# Contract measures (cont_val.meas_cd).
INSTALMENT = 30654
YEARLY_PREMIUM = 30655
CAPITAL = 30656
ENTRY_DATE = 6023
FIRST_PAYMENT_DATE = 6022
CANCELLATION_DATE = 8016

# Status text of a cancelled policy; it and a missing status mean "not open".
CANCELLED_STATUS = "Storno pojistky"

# Cancellation feeds in priority order (after the contract's own date).
CANCEL_FEEDS = ("PZP", "CAKAREN", "REGISTER")

# Claim rows marked non-payable: the text is padded with exactly ten spaces.
NOT_PAYABLE = "Nelikvidny          "

# Claim classes by exact claim-type text.
VEHICLE_CLAIMS = (
    "Škoda na vozidle spôsobená stretom vozidiel",
    "Havária motorového vozidla",
    "Stret so zverou",
    "Škoda na vozidle spôsobená padnutým-odleteným predmetom",
    "Poškodenie skla",
    "Poistenie skiel",
)
HOME_CLAIMS = (
    "Živel - stavba",
    "Živel - domácnosť",
    "Sklo - domácnosť",
    "Sklo - stavba",
    "Stroj - domácnosť",
    "Škoda na nehnuteľnosti",
    "Stroj - stavba",
    "Odcudzenie - domácnosť",
)
LIFE_CLAIMS = (
    "Denné odškodné EUR",
    "Denné odškodné",
    "Hosp. choroby/úrazu EUR",
    "Zrýchlené plnenie úrazu EUR",
    "Trvalé následky",
)

# Catalogue levels.
LVL2_NONLIFE = 3200
NONLIFE_SOURCE = "INSURANCE"
CARD_PRODUCT_TYPES = (16, 136)
CARD_FREE_STANDARD_LVL4 = 1122
CARD_TRAVEL_PRODUCT = "301"

# Product lines: (line, lvl3 code, lvl4 rule).  card_travel is lvl4 3213;
# travel is lvl3 3210 without a lvl4 code; the rest match on lvl3 alone.
CARD_TRAVEL_LVL4 = 3213
TRAVEL_LVL3 = 3210
LVL3_LINES = {
    "mtpl": 3220,
    "casco": 3230,
    "accident_vehicle": 3240,
    "household_property": 3250,
    "business_risk": 3270,
    "risk_life": 3110,
    "invest_life": 3130,
    "reg_expenses": 3120,
}
LOAN_LVL3 = 3140

# The ten product lines of the feature table, in output order.
PRODUCT_LINES = (
    "travel",
    "mtpl",
    "casco",
    "household_property",
    "reg_expenses",
    "card_travel",
    "accident_vehicle",
    "business_risk",
    "risk_life",
    "invest_life",
)
LIFE_LINES = ("risk_life", "invest_life", "reg_expenses")

# Travel details.
EUROPE = "Európa"
RISK_TOURIST = "turisticke"
RISK_SPORT = "rizikove sporty"
RISK_MANUAL = "maualna praca"
RISK_NONMANUAL = "nemanualna praca"
FAMILY_VARIANTS = ("Stan. Family", "EXC. Family")
EXCLUSIVE_VARIANTS = ("EXCLUSIVE", "EXC. Family", "Prémiový")
TRAVEL_SHORT_TRIP_DAYS = 180

# Traveller relation of an insured person.
INSURED_RELATION = "Poistený"

# Home regions.
REGION_WEST = "Západné Slovensko"
REGION_CENTRAL = "Stredné Slovensko"
REGION_EAST = "Východné Slovensko"
REGION_CAPITAL = "Bratislavský kraj"

# Home area labels and their column names: eight contents areas, two building
# areas and eight other areas.
AREA_LABELS = {
    "Pivnica (plocha)": "pivnica_plocha",
    "Garaz (plocha)": "garaz_plocha",
    "Domacnost podkrovie m2": "domacnost_podkrovie_m2",
    "Domacnost byt m2": "domacnost_byt_m2",
    "Povala (plocha)": "povala_plocha",
    "Vedlajsia budova (plocha)": "vedl_budova_plocha",
    "Domacnost garaz m2": "domacnost_garaz_m2",
    "Prizemie (plocha)": "prizemie_plocha",
    "Domacnost vedl. budova m2": "domacnost_vedl_budova_m2",
    "Domacnost prizemie m2": "domacnost_prizemie_m2",
    "Domacnost pivnica m2": "domacnost_pivnica_m2",
    "Podkrovie (plocha)": "podkrovie_plocha",
    "Podlazie (plocha)": "podlazie_plocha",
    "Domacnost povala m2": "domacnost_povala_m2",
    "Byt (plocha)": "byt_plocha",
    "Domacnost podlazie m2": "domacnost_podlazie_m2",
    "Stavba - obývaná plocha": "dom_obyvana_m2",
    "Stavba - neobývaná plocha": "dom_neobyvana_m2",
}
HOUSEHOLD_AREAS = tuple(c for c in AREA_LABELS.values() if c.startswith("domacnost_"))
HOUSE_AREAS = ("dom_obyvana_m2", "dom_neobyvana_m2")
OTHER_AREAS = tuple(c for c in AREA_LABELS.values() if c.endswith("_plocha")) + HOUSE_AREAS

# Card travel tariffs by service name, each with its price position among
# recent card-travel instalments: (n, counted over distinct values).
CARD_TARIFFS = {
    "Standard": ("standard", 1, True),
    "Standard family": ("standard_family", 2, False),
    "Exclusive": ("exclusive", 3, True),
    "Exclusive family": ("exclusive_family", 4, True),
}
CARD_FAMILY_TARIFFS = ("Standard family", "Exclusive family")
CARD_EXCLUSIVE_TARIFFS = ("Exclusive", "Exclusive family")

# Life-person roles in the policy-detail feed.
LIFE_ASSURED_TYPE = "Life Assured"
PAYER_TYPE = "Payer"
COMPANY_SEX = "C"
