"""Tests for account matching and lead deduplication. All names, addresses and phone numbers are synthetic."""

from funnelmill.analytics.duplicates import account_name_matching, duplicate_lead_groups
from tests.comparison import rows_of

COMPANIES = [
    [
        "Velmora Freight",
        "VELMORA FREIGHT",
        " Velmora Freight, Ltd. ",
        "Vélmora-Freight Co Inc",
        "Velmroa Freight",
    ],
    ["Quenby & Daughters", "Quenby and Daughters GmbH", "Qenby & Daughters"],
    ["Telmora Freight"],
    ["Brindle Depot 12"],
    ["Brindle Depot 1"],
    ["Brindle Depot 21"],
    ["Orla"],
    ["Ola"],
    ["山川物流", "山川 物流"],
    ["Long" + "name" * 500, "Log" + "name" * 500],
    ["Same Holding"] * 20,
    [None],
    [None],
    [" - "],
    [""],
]


def test_name_matching_groups_spelling_variants_but_not_distinct_companies(
    spark, crm_of, at_scale
):
    accounts, expected = [], []
    for names in COMPANIES:
        company_id = len(accounts) + 1
        accounts += [{"account_name": name} for name in names]
        expected += [
            (company_id + offset, company_id, len(names))
            for offset in range(len(names))
        ]
    leads = [
        {"lead_id": 1, "account_id": 1},
        {"lead_id": 1, "account_id": 1},
        {"lead_id": 2, "account_id": 5},
    ]

    matched_df = account_name_matching(spark, crm_of(accounts=accounts, leads=leads))
    assert (
        rows_of(matched_df, "account_id", "company_id", "company_accounts") == expected
    )
    assert rows_of(
        matched_df.where("account_id = 5"),
        "company_name",
        "lead_count",
        "company_leads",
    ) == [("Velmora Freight", 1, 2)]


def test_name_matching_returns_no_rows_for_empty_input(spark, empty_crm):
    assert account_name_matching(spark, empty_crm).isEmpty()


def test_leads_are_linked_transitively_except_through_null_ids(spark, crm_of):
    leads = [
        {"lead_id": 9, "email": "kim@x.example"},
        {"lead_id": 5, "email": " KIM@X.example", "phone": "+999 00 11111"},
        {"lead_id": 7, "phone": "(999) 0011111"},
        {"lead_id": None, "email": "kim@x.example", "phone": "999 00 22222"},
        {"lead_id": 1, "email": "none", "phone": "999 00 22222"},
        {"lead_id": 2, "email": "none", "phone": "999"},
        {"lead_id": 3, "phone": "999"},
    ]
    groups = rows_of(duplicate_lead_groups(spark, crm_of(leads=leads)))
    assert groups == [(1, 1, 1), (2, 2, 1), (3, 3, 1), (5, 5, 3), (7, 5, 3), (9, 5, 3)]
