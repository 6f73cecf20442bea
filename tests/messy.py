"""Small synthetic test tables with nulls, duplicates, whitespace padding and malformed text."""

import datetime
import random
from pathlib import Path

from perkmart.schemas import MANIFEST, RAW_SCHEMAS, SIDE_SCHEMAS
from tests.support import write_tables

LARGE_INT = 2**62
PADDINGS = [" {}", "{} ", "{}\t", "\N{NO-BREAK SPACE}{}", "\N{IDEOGRAPHIC SPACE}{}\n"]
INVALID_DATES = [
    None,
    "",
    "1900-01-00",
    "2025-02-30",
    "2025/03/09",
    "2025-03",
    "2025",
    "0000-01-01",
    "13/1/2025",
    "1/1/0000",
    " 2025-01-05",
    "2025-01-05\n",
    "2025-01-05 10:00:00",
    "２０２５-01-05",
    "pending",
]
NAMES = [
    "Plain",
    "East, wing",
    'The "Two"',
    "back\\slash\\",
    "two\nlines",
    "old\r\nlines",
    " padded ",
    "霧橋 😀",
    "#hash",
    '"',
    "",
    None,
    "x" * 5000,
]


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def rarely(self, default, *alternatives, chance=0.1):
        return (
            self.random.choice(alternatives)
            if self.random.random() < chance
            else default
        )

    def padded(self, text: str, chance=0.1):
        return self.rarely(
            text, None, *(template.format(text) for template in PADDINGS), chance=chance
        )

    def customer(self):
        return self.rarely(
            self.random.randrange(-3, 45), None, 7, 7, 7, LARGE_INT, chance=0.3
        )

    def money(self, upper_bound: int):
        return self.rarely(
            self.random.randrange(upper_bound * 4) / 4,
            None,
            0.0,
            -10.0,
            10.0,
            chance=0.25,
        )

    def date(self, day: datetime.date, slash_chance=0.02):
        iso = self.rarely(day.isoformat(), f"{day.year}-{day.month}-{day.day}")
        formatted = self.rarely(
            iso, f"{day.month}/{day.day}/{day.year}", chance=slash_chance
        )
        return self.rarely(formatted, *INVALID_DATES)

    def day(self):
        random_date = datetime.date(2024, 10, 1) + datetime.timedelta(
            self.random.randrange(450)
        )
        return self.rarely(
            random_date, *(datetime.date(2025, 12, n) for n in range(1, 9)), chance=0.2
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 12) + [{}]
        self.random.shuffle(rows)
        return rows


def messy_raw_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for the eight raw tables, with low-cardinality keys to force collisions."""
    gen = _MessyDataGenerator(seed)
    randrange = gen.random.randrange
    rarely = gen.rarely
    tables = {table: [] for table in RAW_SCHEMAS}

    def add_row(table: str, *values) -> None:
        tables[table].append(dict(zip(RAW_SCHEMAS[table].names, values)))

    for cart_index in range(400):
        customer_id = gen.customer()
        payment_date = gen.day()
        card_id = rarely(customer_id, None, randrange(60), chance=0.06)
        recorded_date = payment_date + datetime.timedelta(rarely(0, 3, 40, chance=0.2))
        voucher_id = rarely(randrange(12), None, 99)
        cart_id = rarely(cart_index, None, randrange(400), LARGE_INT)
        points = rarely(100 * randrange(1, 9), None, -900)
        add_row(
            "voucher_redemption",
            gen.date(payment_date),
            cart_id,
            card_id,
            customer_id,
            voucher_id,
            points,
            gen.date(recorded_date),
        )

        code = f"Code{cart_index}"
        used_date = payment_date + datetime.timedelta(randrange(-3, 100))
        if randrange(20):
            issued_code = rarely(code, None, f"Code{randrange(400)}", "")
            add_row(
                "voucher_codes",
                rarely(cart_index, None, randrange(450)),
                issued_code,
                rarely(gen.date(used_date), None, chance=0.3),
            )
        for _ in range(rarely(1, 0, 0, 0, 2, chance=0.4)):
            txn_number = rarely(randrange(170), 1, 2, chance=0.1)
            add_row(
                "voucher_sales",
                gen.padded(f"T{txn_number}", chance=0.15),
                rarely(customer_id, gen.customer(), chance=0.12),
                gen.date(rarely(used_date, gen.day()), slash_chance=0.6),
                gen.padded(f"S{rarely(txn_number % 9, 0, 11)}"),
                rarely(txn_number // 3, None, 5),
                rarely(txn_number * 10.25, None, 0.0, -5.0),
                rarely(txn_number % 4, None),
                rarely(gen.padded(code, chance=0.05), code.lower(), "Unknown"),
                gen.money(40),
            )
    for _ in range(250):
        add_row(
            "promocode_discount",
            gen.padded(f"S{randrange(10)}"),
            rarely(randrange(60), None),
            gen.money(20),
        )
    for _ in range(600):
        transaction_id = rarely(f"T{randrange(10, 230)}", "STANDING", " ", chance=0.12)
        add_row(
            "bucket_sales", gen.padded(transaction_id), gen.money(900), gen.money(400)
        )
    for _ in range(350):
        status = rarely(
            gen.padded("Active"),
            "Closed",
            "ACTIVE",
            "İdle",
            "\U0001f600",
            "\N{FULLWIDTH TILDE}",
        )
        consent = rarely(gen.padded("Yes"), "No", "YES", chance=0.3)
        consent_date = gen.date(
            rarely(datetime.date(2025, 3, 1), gen.day(), chance=0.4)
        )
        add_row(
            "customer_history",
            rarely(randrange(-5, 150), None, LARGE_INT),
            gen.customer(),
            status,
            consent,
            consent_date,
        )
    for voucher_id, name in enumerate(NAMES):
        add_row(
            "voucher_history",
            rarely(voucher_id, None, 3),
            f"product {voucher_id}",
            name,
        )
        brand = rarely(f"Brand{voucher_id % 3}", None, "BRAND0", chance=0.3)
        add_row(
            "store_branch",
            f"S{voucher_id % 10}",
            brand,
            name,
            rarely("Mall", "Kiosk", None, chance=0.5),
        )
    return {table: gen.with_repeats(rows) for table, rows in tables.items()}


def csv_line(values) -> str:
    """Format values as a single CSV record, quoting fields where needed."""
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"\r\n') else field
        for field in fields
    )


def messy_inbox() -> dict[str, list[dict]]:
    """Build daily file drops: valid files, edge-case and malformed files, then corrections.

    A fourth drop contains only an empty file.
    """
    files = []
    lines = [{"line_id": 0, "file_id": 999, "line": "belongs,to,no,file"}]

    def add_file(day: int, name: str, header: str, *data_lines: str) -> None:
        file_id = len(files)
        files.append(
            {
                "file_id": file_id,
                "drop_date": datetime.date(2025, 5, day),
                "file_name": name,
                "header": header,
            }
        )
        for line in data_lines:
            lines.append({"line_id": 2 * len(lines), "file_id": file_id, "line": line})

    headers = {
        name: csv_line(RAW_SCHEMAS[table].names) for name, table in MANIFEST.items()
    }
    redemptions = [
        f"2025-04-{n:02},{n},90{n},{n % 3},7,100,2025-04-{n:02}" for n in range(1, 7)
    ]
    codes = [f"{n},C{n}," for n in range(1, 9)]
    sales = [
        "T1,1,4/9/2025,S1,5,90.5,2,C1,10",
        '"T1",NA,2025-04-09,S1, 5 ,9.05e1,3 pcs,"C2",+30',
        "T2,2,,S2,6,.5,1,C3",
    ]

    add_file(
        1, "voucher_redemption.csv", headers["voucher_redemption.csv"], *redemptions, ""
    )
    add_file(1, "voucher_code.csv", headers["voucher_code.csv"], *codes)
    add_file(1, "voucher_sales.csv", headers["voucher_sales.csv"], *sales)
    add_file(
        1,
        "bucket_sales.csv",
        headers["bucket_sales.csv"],
        "T1 ,100,-0",
        "T1 ,20.50,N/A",
        "T2,1e999,3.",
    )
    add_file(
        1,
        "branch.csv",
        headers["branch.csv"],
        'S1,a"b,"East, ""Two"" \\",Mall',
        'S2," padded ",None,""',
    )
    add_file(
        1,
        "customer.csv",
        headers["customer.csv"],
        "1,1,Active,Yes,2025-01-01",
        "1,1,Active,Yes,2025-01-01",
    )
    add_file(
        1,
        "notes.csv",
        "id,rate,huge,blank,word,id,never",
        "1,1,9223372036854775808,,a,x",
        " 2 ,NA,1,null,7,y",
    )

    reordered_header = "\N{BYTE ORDER MARK}" + csv_line(
        ["extra", *reversed(RAW_SCHEMAS["voucher_redemption"].names), "cart_id"]
    )
    reordered_lines = [
        ",".join(["x", *reversed(line.split(",")), "0"]) for line in redemptions[1:]
    ]
    add_file(
        2,
        "voucher_redemption.csv",
        reordered_header,
        *reordered_lines,
        "x,,500,7,1,901,2",
        "x,,,,,,4.0",
        " ",
    )
    add_file(
        2,
        "voucher_code.csv",
        headers["voucher_code.csv"],
        *codes,
        '"9,C9',
        '"9"x,C9',
        "9,C9,,",
        "9,C9,,",
    )
    add_file(
        2, "voucher_sales.csv", "voucher_code,qty,transaction_id", "C1,2,T1", '"C2,1'
    )
    add_file(
        2,
        "bucket_sales.csv",
        '"product_cogs","sales_before_discount",transaction_id',
        "0,1e2,T1 ",
        ",20.5,T1 ",
    )
    add_file(2, "branch.csv", '"store_code,brand', "S1,b", "")
    add_file(2, "customer.csv", headers["customer.csv"])
    add_file(2, "Branch.csv", headers["branch.csv"], "S9,b,c,d")

    add_file(
        3,
        "voucher_redemption.csv",
        headers["voucher_redemption.csv"],
        *redemptions[:4],
        "2025-04-08,8,908,,7,50",
    )
    add_file(3, "customer.csv", headers["customer.csv"], "1,1,Active,Yes,2025-01-01")
    add_file(4, "empty.csv", "")
    return {"inbox_files": files, "inbox_lines": lines[::-1]}


def messy_mailings(seed: int = 1) -> dict[str, list[dict]]:
    """Generate overlapping campaign audiences and basket headers with many duplicate keys."""
    gen = _MessyDataGenerator(seed)
    randrange = gen.random.randrange
    rarely = gen.rarely
    tables = {
        "campaign_audience": [
            (
                rarely(randrange(6), None),
                gen.customer(),
                rarely(gen.day(), None),
                rarely(True, False, None),
            )
            for _ in range(500)
        ],
        "basket_headers": [
            (
                gen.padded(f"T{randrange(260)}"),
                gen.customer(),
                gen.date(gen.day(), slash_chance=0.5),
            )
            for _ in range(400)
        ],
    }
    return {
        table: gen.with_repeats(
            [dict(zip(SIDE_SCHEMAS[table].names, row)) for row in rows]
        )
        for table, rows in tables.items()
    }


def write_messy_tables(data_dir: Path, seed: int = 1) -> str:
    return write_tables(
        data_dir, **messy_raw_tables(seed), **messy_inbox(), **messy_mailings(seed)
    )
