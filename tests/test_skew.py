"""A hot address holding a third of all contact lines, against a plain
Python computation of the same ranking and build."""

from __future__ import annotations

import random

from leadsmith.operators import contacts as C
from leadsmith.plans import staging

SCHEMA = (
    "file_id long, line_no long, company_id string, contact_id string, associated_property_address_full string, "
    "first_name string, last_name string, contact_flags string, email_address_1 string, phone_1 string"
)
MINIMAL = ["External Id", "Full Address", "Property Street", "Property City", "Property State", "Property ZIP",
           "Status", "Campaign", "Phase", "Seller", "Seller2", "Seller3", "Tags"]


def _made_up_contacts(n: int, seed: int = 3) -> list[tuple]:
    # Made-up contact lines for the test: one apartment complex gets a third of them.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        addr = "1 Tower Plaza, Big City, TX 75001" if i % 3 == 0 else f"{rnd.randint(1, 400)} Elm St, Town, MO 64127"
        base = rnd.choice(["Ann", "Bo", "Cy", "Di", "Ed", None])
        first = f"{base}{rnd.randint(0, 300)}" if base and rnd.random() < 0.95 else None
        rows.append((1 + i // 1000, 2 + i % 1000, "co", str(rnd.randint(0, 999)) if rnd.random() < 0.9 else "x",
                     addr, first, "Lee", "Likely Owner" if rnd.random() < 0.2 else None,
                     f"p{i}@x.org" if rnd.random() < 0.5 else None, None))
    rows += rows[:50]  # copies of lines
    return rows


def _key(a: str) -> str:
    import re
    return re.sub(r"[^a-z0-9]+", " ", a.strip().lower()).strip()


def _python_ranks(rows):
    seen, lines = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            lines.append(r)
    groups: dict[str, list] = {}
    for f, ln, co, cid, addr, first, last, flags, email, phone in lines:
        name = " ".join(x.strip() for x in (first, last) if x and x.strip()) or cid.strip() or "Unknown"
        try:
            sid = int(float(cid))
        except ValueError:
            sid = 0
        owner = "likely owner" in (flags or "").lower()
        reach = bool(email)
        groups.setdefault(_key(addr), []).append(((not owner, not reach, sid, f, ln), name))
    out = {}
    for k, members in groups.items():
        kept, names = [], set()
        for order, name in sorted(members):
            if name.lower() not in names:
                names.add(name.lower())
                kept.append(name)
        out[k] = kept
    return out


def test_ranking_and_build_with_a_hot_address(spark):
    rows = _made_up_contacts(6000)
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    want = _python_ranks(rows)
    got: dict[str, list] = {}
    for r in C.rank_contacts(df).collect():
        got.setdefault(r.addr_key, []).append((r.rank, r.name))
    assert {k: [n for _, n in sorted(v)] for k, v in got.items()} == want
    assert len(want["1 tower plaza big city tx 75001"]) > 500

    props = spark.createDataFrame([(9, 2, "co", "E1", "1 Tower Plaza, Big City, TX 75001", "Owner")],
                                  "file_id long, line_no long, company_id string, external_id string, "
                                  "full_address string, seller string")
    row = staging.build_staging(props, df, MINIMAL, 5).first()
    top = want["1 tower plaza big city tx 75001"]
    assert (row.seller, row.seller2, row.seller3) == tuple(top[:3])
    assert row.tags == "extra_sellers:" + ", ".join(top[3:5])
