"""Small hand-made exports that separate the behaviours the reports must keep.

All rows are invented for the tests; names, cards and amounts are made up.
"""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from paylake.sources.schemas import (CARD_COLUMNS, COMPANY_COLUMNS, PRODUCT_COLUMNS,
                                     TRANSACTION_COLUMNS, USER_COLUMNS)

# id, card, company, user, time, amount, declined, basket
EDGE_TRANSACTIONS = [
    ("t1", "k1", "c1", "1", "2021-12-30 10:00:00", "100", "0", "1, 2"),
    ("t2", "k1", "c1", "1", "2021-12-31 09:00:00", "200", "1", "1,1"),
    ("t3", "k1", "c2", "1", "2022-01-01 09:00:00", "300", "1", "2"),
    ("t4", "k1", "c2", "1", "2022-01-03 09:00:00", "1000", "1", "99"),
    ("t5", "k2", "c1", "2", "2021-12-31 23:59:59", "400", "0", "2,x"),
    ("t6", "k2", "c2", "2", "2022-01-01 00:00:00", "350", "0", ""),
    ("t7", "k3", "c2", "3", "2022-01-04 12:00:00", "n/a", "1", None),
    ("t8", "k3", None, "3", "2022-01-05 12:00:00", "50", "1", "1"),
]

# change id, op, received at, id, card, company, amount, time
EDGE_CHANGES = [
    (1, "delete", "2023-01-02 10:00:00", "t2", None, None, None, None),
    (2, "update", "2023-01-02 11:00:00", "t9", "k1", "c1", "5", "2022-01-06 08:00:00"),
    (3, "insert", "2023-01-02 12:00:00", "t9", "k9", "c9", "7", "2022-01-06 09:00:00"),
    (4, "update", "2023-01-02 13:00:00", "t9", "k9", "c9", "8", "2022-01-06 09:00:00"),
    (5, "delete", "2023-01-02 14:00:00", "t1", None, None, None, None),
    (6, "insert", "2023-01-02 15:00:00", "t1", "k1", "c1", "111", "2021-12-30 10:00:00"),
    (6, "insert", "2023-01-02 15:00:00", "t1", "k1", "c1", "111", "2021-12-30 10:00:00"),
    (8, "delete", "2023-01-02 16:00:00", "t3", None, None, None, None),
    (7, "update", "2023-01-02 16:00:00", "t3", "k1", "c2", "333", "2022-01-01 09:00:00"),
]


def _text_table(columns, rows):
    return pa.table({c: pa.array([r.get(c) for r in rows], pa.string()) for c in columns})


def write_edge_exports(folder: str) -> str:
    """Write the edge-case exports as Parquet files under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    tx = [dict(zip(["id", "card_id", "business_id", "user_id", "timestamp", "amount",
                    "declined", "product_ids"], r)) for r in EDGE_TRANSACTIONS]
    companies = [{"company_id": c, "company_name": c, "phone": "000", "email": f"{c}@x.test",
                  "country": "Germany" if c != "c3" else "France", "website": "w"}
                 for c in ("c1", "c2", "c3")]
    cards = [{"id": k, "user_id": u, "iban": f"IB{u}"} for k, u in
             (("k1", "1"), ("k2", "2"), ("k3", "3"), ("k4", "3"))]
    users = [{"id": str(i), "name": f"N{i}", "surname": f"S{i}", "email": f"u{i}@x.test"}
             for i in (1, 2, 3)]
    products = [{"id": str(i), "product_name": f"P{i}", "price": p, "colour": "#000000",
                 "warehouse_id": "WH-1"} for i, p in ((1, "0.50"), (2, "10.00"), (3, "$4.5"))]
    tables = {
        "transactions": _text_table(TRANSACTION_COLUMNS, tx),
        "companies": _text_table(COMPANY_COLUMNS, companies),
        "credit_cards": _text_table(CARD_COLUMNS, cards),
        "european_users": _text_table(USER_COLUMNS, users),
        "american_users": _text_table(USER_COLUMNS, []),
        "products": _text_table(PRODUCT_COLUMNS, products),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    change_rows = [dict(zip(["change_id", "op", "received_at", "id", "card_id", "business_id",
                             "amount", "timestamp"], r)) for r in EDGE_CHANGES]
    updates = pa.table({
        "change_id": pa.array([r["change_id"] for r in change_rows], pa.int64()),
        "op": pa.array([r["op"] for r in change_rows], pa.string()),
        "received_at": pa.array([datetime.fromisoformat(r["received_at"]) for r in change_rows],
                                pa.timestamp("us")),
        **{c: pa.array([r.get(c) for r in change_rows], pa.string()) for c in TRANSACTION_COLUMNS},
    })
    pq.write_table(updates, f"{folder}/transaction_updates.parquet")
    changes = pa.table({"change_id": pa.array([], pa.int64()), "card_id": pa.array([], pa.string()),
                        "iban": pa.array([], pa.string()), "pin": pa.array([], pa.string()),
                        "changed_at": pa.array([], pa.timestamp("us"))})
    pq.write_table(changes, f"{folder}/card_changes.parquet")
    return folder
