"""Accounts of one person, against a plain closure over all pairs. All contacts are made up."""

import random
import re

from stockroom.plans.identities import customer_identities

SCHEMA = "customer_id long, customer_name string, customer_email string, customer_phone string"


def plain(rows):
    def keys(r):
        _, name, email, phone = r
        email, name = (email or "").strip().lower(), (name or "").strip().lower()
        phone = re.sub(r"^\+44", "0", re.sub(r"\s", "", phone or ""))
        out = {("e", email)} if email else set()
        return out | ({("n", name, phone)} if name and re.fullmatch("[0-9]+", phone) else set())

    ids = sorted({r[0] for r in rows if r[0] is not None})
    person = {i: i for i in ids}
    holders = {}
    for r in rows:
        for k in keys(r) if r[0] is not None else ():
            holders.setdefault(k, set()).add(r[0])
    changed = True
    while changed:
        changed = False
        for group in holders.values():
            least = min(person[i] for i in group)
            for i in group:
                if person[i] != least:
                    person[i], changed = least, True
    return sorted((i, person[i], list(person.values()).count(person[i])) for i in ids)


def found(spark, rows):
    return sorted(map(tuple, customer_identities(spark.createDataFrame(rows, SCHEMA)).collect()))


def test_chains_shared_phones_and_empty_values(spark):
    rng = random.Random(1)
    phones = ["07700 900001", "+44 7700900001", "077009OOO01", "n/a", "", None, "0770 0900002"]
    rows = [
        (i, rng.choice([" Ann Example", "ann example ", "Bo Muster", None, ""]), rng.choice([None, "", " ", f"{i}@x.test", f"{i // 9}@y.test", f" {i // 9}@Y.test"]), rng.choice(phones))
        for i in range(150)
    ]
    rows += [(1000 + i, "X", f"{(i + 1) // 2}@chain.test", f"{i // 2}") for i in range(40)]  # by email and phone in turn
    rows += rows[:30] + [(5, "Z", "1@y.test", None), (None, "Ann Example", "2@y.test", "07700900001")]
    got = found(spark, rows)
    assert got == plain(rows)
    assert (1039, 1000, 40) in got


def test_one_key_of_very_many_accounts(spark):
    rows = [(i, None, "shop@example.test", None) for i in range(3000)] + [(5000, None, "else@example.test", None)]
    got = found(spark, rows)
    assert {(p, n) for i, p, n in got if i < 3000} == {(0, 3000)} and got[-1] == (5000, 5000, 1)


def test_no_accounts(spark):
    assert found(spark, []) == [] and found(spark, [(None, "a", "a", "1")]) == []
    assert found(spark, [(3, None, None, None)]) == [(3, 3, 1)]
