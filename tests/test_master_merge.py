"""Test account and contact deduplication. All names and addresses are fictional."""

from __future__ import annotations

from termbook import open_tables
from termbook.customers.duplicates import customer_master_merge, with_master_account
from termbook.sinks.store import TableStore
from tests.support import collect_rows, write_tables

MEDIA_ACCOUNT_FIELDS = {"subclass": "Media", "customer_code": "C2"}
ACCOUNTS = [
    {
        "account_id": 1,
        "bu_id": 1,
        "customer_name": "Alder & Birch",
        "customer_code": "",
    },
    {
        "account_id": 2,
        "bu_id": 1,
        "customer_name": "ALDER-BIRCK",
        "customer_code": "C2",
    },
    {
        "account_id": 3,
        "bu_id": 1,
        "customer_name": "Alder Birchs",
        "customer_code": "C3",
    },
    {
        "account_id": 4,
        "bu_id": 1,
        "customer_name": "alder birch",
        **MEDIA_ACCOUNT_FIELDS,
    },
    {"account_id": 5, "bu_id": 2, "customer_name": "Alder & Birch"},
    {"account_id": 6, "bu_id": 1, "customer_name": "Elm"},
    {"account_id": 7, "bu_id": 1, "customer_name": "Elm"},
    {"account_id": 8},
]
CONTACT_NAME_FIELDS = {"last_name": "Ash", "first_name": "Kim"}
CONTACTS = [
    {"contact_id": 1, "person_id": 10, **CONTACT_NAME_FIELDS},
    {
        "contact_id": 2,
        "person_id": 10,
        **CONTACT_NAME_FIELDS,
        "email": "kim@alder.example",
    },
    {
        "contact_id": 3,
        "person_id": 30,
        **CONTACT_NAME_FIELDS,
        "email": " KIM@alder.example",
        "phone": "+999 1",
    },
    {
        "contact_id": 4,
        "person_id": 40,
        **CONTACT_NAME_FIELDS,
        "email": "kim@elm.example",
    },
    {
        "contact_id": 5,
        "person_id": 50,
        "last_name": "Oak",
        "email": "kim@alder.example",
    },
    {"contact_id": 6, **CONTACT_NAME_FIELDS, "email": "none"},
    {"contact_id": 7, **CONTACT_NAME_FIELDS, "email": "none"},
]
AGREEMENTS = [
    {"agreement_id": 1, "account_id": 3, "person_id": 30},
    {"agreement_id": 2, "account_id": 5, "person_id": 40},
    {"agreement_id": 3, "account_id": 99, "person_id": 99},
    {"agreement_id": 4},
    {"agreement_id": 5, "account_id": 1, "person_id": 10},
]


def test_merges_duplicates_and_maps_agreements_to_master_records(spark, tmp_path):
    tables = {
        "customer_account": ACCOUNTS,
        "contact": CONTACTS,
        "agreement": AGREEMENTS,
    }
    output = str(tmp_path / "masters")
    links_df = customer_master_merge(
        spark, write_tables(tmp_path / "source", tables), output
    )

    assert sorted(map(tuple, links_df.collect())) == [
        (1, 3, 1, "Alder & Birch", 30, 10, 1, "kim@alder.example"),
        (2, 5, 5, "Alder & Birch", 40, 40, 4, "kim@elm.example"),
        (3, 99, 99, None, 99, 99, None, None),
        (4, None, None, None, None, None, None, None),
        (5, 1, 1, "Alder & Birch", 10, 10, 1, "kim@alder.example"),
    ]
    store = TableStore(spark, output)
    assert dict(store.read("account_map").collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 5,
        6: 6,
        7: 7,
        8: 8,
    }
    assert dict(store.read("contact_map").collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 5,
        6: 6,
        7: 7,
    }

    accounts = {
        row["account_id"]: row for row in collect_rows(store.read("customer_account"))
    }
    contacts = {row["contact_id"]: row for row in collect_rows(store.read("contact"))}
    assert (accounts.keys(), contacts.keys()) == ({1, 5, 6, 7, 8}, {1, 4, 5, 6, 7})
    assert (accounts[1]["customer_code"], accounts[1]["subclass"]) == ("C2", "Media")
    assert contacts[1]["phone"] == "+999 1"


def test_fuzzy_merge_requires_evidence_same_digits_and_direct_match_to_master(
    spark, tmp_path
):
    customers = [("Alder Birch", "C1"), ("Alder Birck", "C1"), ("Alder Bircks", "C1")]
    customers += [
        ("Elder Birch", "C2"),
        *((f"Northgate Store {n}", "N") for n in range(1, 121)),
    ]
    accounts = [
        {"account_id": n, "bu_id": 1, "customer_name": name, "customer_code": code}
        for n, (name, code) in enumerate(customers)
    ]
    tables = open_tables(spark, write_tables(tmp_path, {"customer_account": accounts}))
    merged_df = with_master_account(tables).where("account_id != master_account_id")
    assert merged_df.select("account_id", "master_account_id").collect() == [(1, 0)]
