"""Linked client records against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from profilekit.plans.customers import AGREEMENT, link_accounts
from tests.tables import table

FORMS = ["", " Ltd", " Pvt. Ltd.", "  Private Limited", " LLP", " & Co"]


def companies(rng, count):
    """Made-up client records: some companies have several, with other legal forms, typos and missing values."""
    rows, owner = [], {}
    syllables = ["ka", "ro", "mi", "ten", "sal", "vor", "du", "pel", "é"]
    for company in range(count):
        name = " ".join("".join(rng.choices(syllables, k=3)) for _ in range(2))
        own = {"pincode": str(rng.randrange(100000, 999999)), "zonalManager": rng.randrange(40), "keyAccountManager": rng.randrange(40), "channelPartnerName": rng.choice(["Nova", "Apex", "nan"])}
        for _ in range(rng.choice([1, 1, 1, 2, 5])):
            at = rng.randrange(len(name))
            spelling = name[:at] + rng.choice(["", "x"]) + name[at + 1 :] if rng.random() < 0.2 else name
            values = {c: v if rng.random() < 0.8 else None for c, v in own.items()}
            owner[len(rows)] = company
            rows.append({"id": len(rows), "loginId": rng.randrange(10**6), "clientName": spelling.title() + rng.choice(FORMS), **values})
    return rows, owner


def test_finds_planted_companies(spark):
    rows, owner = companies(random.Random(3), 300)
    true = {(a, b) for a, b in combinations(owner, 2) if owner[a] == owner[b]}
    found = link_accounts(table(spark, "client_details", rows), others=2 * len(true) / len(rows)).collect()
    customer = {c: r.customer_id for r in found for c in (r.client_a, r.client_b)}
    joined = {(a, b) for a, b in combinations(owner, 2) if a in customer and customer[a] == customer.get(b)}
    assert len(joined & true) >= 0.95 * len(joined)
    assert len(joined & true) >= 0.9 * len(true)


def test_probable_pairs_meet_over_links_as_probable(spark):
    """Few names and values, so that many records share them."""
    rng = random.Random(5)
    pick = lambda *values: rng.choice([*values, None])
    rows = [
        {"id": i, "clientName": rng.choice(["Apex Movers", "Apex Mover", "Hill Infra", "Hill Infra"]) + rng.choice(FORMS), "loginId": rng.randrange(60),
         "pincode": pick("1", "2", "3", "4", "NaN"), "zonalManager": pick(1, 2, 3), "keyAccountManager": pick(*range(9)), "channelPartnerName": pick("Nova", "-")}
        for i in range(80)
    ]
    text = lambda v: None if v in (None, "NaN", "-") else str(v).lower()
    core = [" ".join(r["clientName"].lower().split()[:2]) for r in rows]

    def probability(i, j):
        odds = 0.1 * (0.9 / core.count(core[i]) if core[i] == core[j] else 0.1 / (core.count(core[i]) + core.count(core[j])))
        if core[i] != core[j] and {core[i][0], core[j][0]} == {"a", "h"}:
            return 0.0
        for c, share in AGREEMENT.items():
            value = text(rows[i][c])
            if value is not None and value == text(rows[j][c]):
                odds *= max(1.0, share * len(rows) / sum(text(r[c]) == value for r in rows))
        return odds / (1 + odds)

    found = {(r.client_a, r.client_b): r.probability for r in link_accounts(table(spark, "client_details", rows), least=0.02).collect()}
    assert found
    for (a, b), p in found.items():
        assert a < b and abs(p - probability(a, b)) < 1e-9
    link = lambda a, b: found.get((min(a, b), max(a, b)), 0.0)
    for a, b in combinations(range(len(rows)), 2):
        p = probability(a, b)
        if p >= 0.02 + 1e-9:
            assert max([link(a, b), *(min(link(a, c), link(c, b)) for c in range(len(rows)))]) >= p - 1e-9


def test_odd_rows(spark):
    rows = [{"id": 1, "clientName": None}, {"id": 2, "clientName": "Private Limited"}, {"id": None, "clientName": "A"}] + [{"id": 3, "clientName": "Apex Infra", "pincode": "7"}] * 2
    assert link_accounts(table(spark, "client_details", rows)).count() == 0
    assert link_accounts(table(spark, "client_details", [])).count() == 0
