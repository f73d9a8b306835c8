"""Small synthetic marketplace dataset for tests. Nearly every row covers an edge case."""

from datetime import date, datetime

from martsmith.plans.marketplace import source
from tests.support import write_table

EARLY = datetime(2017, 6, 1)
MIDDLE = datetime(2018, 3, 1)
LATE = datetime(2018, 9, 1)
NAN = float("nan")

ROWS = {
    source.CUSTOMERS: [
        ("c1", "ana", 100, " SAO paulo ", "SP", EARLY),
        ("c2", "ana", 200, "Rio", "RJ", MIDDLE),
        ("c3", "bo", 100, "Santos", "SX", MIDDLE),
        ("c4", "cy", 300, None, "MG", EARLY),
        ("c5", "di", None, "sao", "MG", EARLY),
        ("c6", "ed", 0, "Unknown", "Unknown", EARLY),
    ],
    source.SELLERS: [
        ("s1", 100, "São Paulo", "SP"),
        ("s2", None, None, None),
        ("s3", 400, "", "PR"),
    ],
    source.ORDERS: [
        (
            "o1",
            "c1",
            "shipped",
            "2017-05-01 23:00:00",
            "2017-05-02",
            "2017-05-01",
            None,
            "2017-05-10",
            EARLY,
        ),
        (
            "o1",
            "c1",
            "delivered",
            "2017-05-01 23:00:00",
            None,
            "",
            "20170510 23:59:59",
            "2017-05-10",
            MIDDLE,
        ),
        (
            "o2",
            "c2",
            "delivered",
            "20180201 08:00:00",
            None,
            None,
            "2018-02-20",
            "2018-02-14",
            MIDDLE,
        ),
        (
            "o2",
            "c2",
            "delivered",
            "20180201 08:00:00",
            None,
            None,
            "2018-02-20",
            "2018-02-14",
            MIDDLE,
        ),
        (
            "late",
            "c3",
            "delivered",
            "2017-05-01 23:00:00",
            None,
            None,
            "pending",
            "2017-05-09",
            MIDDLE,
        ),
        ("old", "c4", "canceled", "2015-12-31", None, None, None, None, EARLY),
        (
            "undated",
            "c5",
            "delivered",
            "2018-02-30 10:15:00",
            None,
            None,
            None,
            None,
            LATE,
        ),
        ("stranger", "nobody", "delivered", "2018-08-01", None, None, None, None, LATE),
        ("blank", "c6", None, "2018-08-02", None, None, None, None, LATE),
    ],
    source.ORDER_ITEMS: [
        ("o1", 1, "p1", "s1", 10.005, 1.0, EARLY),
        ("o1", 1, "p1", "s1", 10.005, 1.0, EARLY),
        ("o1", 2, None, "s2", 5.0, 0.0, EARLY),
        ("o1", 3, "p1", "s1", NAN, 1.0, EARLY),
        ("o2", 1, "p1", "s1", 20.0, 2.0, MIDDLE),
        ("o2", 2, "p2", None, 7.0, 2.0, MIDDLE),
        ("o2", 3, "p2", "s3", 3.0, None, MIDDLE),
        ("late", 1, "p2", "s3", 4.0, 1.0, MIDDLE),
        ("old", 1, "p1", "s1", 8.0, 1.0, EARLY),
        ("undated", 1, "p1", "s1", 9.0, 1.0, LATE),
        ("stranger", 1, "p1", "s1", 9.0, 1.0, LATE),
        ("blank", 1, "gone", "s2", 1.0, 1.0, LATE),
        ("no such order", 1, "p1", "s1", 9.0, 1.0, LATE),
    ],
    source.PAYMENTS: [
        ("o1", 1, "credit_card", 0, 16.01, EARLY),
        ("o1", 2, None, 1, 0.004, EARLY),
        ("o2", 1, "UNKNOWN", 3, -5.0, MIDDLE),
        ("o2", 2, "voucher", None, 5.0, MIDDLE),
        ("o2", 2, "voucher", None, 5.0, MIDDLE),
    ],
    source.REVIEWS: [
        ("r1", "o1", 5, None, None, "2017-05-11", "never", EARLY),
        ("r1", "o2", 5, None, None, "2018-02-21", "2018-02-22 09:00:00", MIDDLE),
        ("r2", "o2", 9, "", None, "2018-02-22", None, MIDDLE),
        ("r3", "old", 1, "Unknown", "No Comment", "2016-01-05", None, EARLY),
        ("r4", "late", None, " ", "no score", "2018-02-01", None, MIDDLE),
    ],
    source.PRODUCTS: [
        (
            "p1",
            date(2017, 1, 1),
            "pc_gamer",
            None,
            1.0,
            1.0,
            3.0,
            1001.0,
            10.0,
            20.0,
            20.0,
        ),
        (
            "p1",
            date(2018, 2, 1),
            "beleza",
            "Health & Beauty",
            1.0,
            1.0,
            3.0,
            1001.0,
            10.0,
            20.0,
            20.0,
        ),
        (
            "p1",
            date(2018, 2, 2),
            "beleza",
            "Health & Beauty",
            1.0,
            1.0,
            21.0,
            1001.0,
            10.0,
            20.0,
            20.0,
        ),
        ("p2", date(2017, 1, 1), "", "ignored", None, None, 2.5, 0.0, 1.0, 1.0, NAN),
        ("p2", date(2018, 2, 1), None, None, None, None, 2.5, 0.0, 1.0, 1.0, None),
    ],
}

LEADS = [
    {
        "mql_id": "m1",
        "lead_stage": "qualified",
        "first_contact_date": date(2017, 5, 1),
        "received_at": EARLY,
    },
    {
        "mql_id": "m2",
        "lead_stage": "qualified",
        "first_contact_date": date(2018, 2, 1),
        "origin": "ad",
        "received_at": MIDDLE,
    },
    {
        "mql_id": "m3",
        "lead_stage": "qualified",
        "first_contact_date": date(1900, 1, 1),
        "received_at": EARLY,
    },
    {
        "mql_id": "m2",
        "lead_stage": "closed",
        "seller_id": "nobody",
        "won_date": "soon",
        "received_at": LATE,
    },
    {
        "mql_id": "m4",
        "lead_stage": "closed",
        "seller_id": "s1",
        "lead_type": "online",
        "received_at": MIDDLE,
    },
    {
        "mql_id": "m1",
        "lead_stage": "closed",
        "seller_id": "s1",
        "won_date": "2017-04-29 10:00:00",
        "business_segment": "toys",
        "has_company": "1",
        "declared_product_catalog_size": " 500 ",
        "declared_monthly_revenue": "many",
        "received_at": MIDDLE,
    },
]


def write_marketplace(data_dir):
    for table, rows in ROWS.items():
        write_table(
            data_dir,
            table,
            [dict(zip(table.columns, row, strict=True)) for row in rows],
        )
    write_table(data_dir, source.LEADS, LEADS)
    return str(data_dir)
