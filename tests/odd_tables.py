"""Small synthetic warehouse tables covering edge cases, including malformed staged lines."""

from datetime import date, datetime
from decimal import Decimal

from tests import odd_pages

LOADED = datetime(2024, 3, 1)
LOADED_LATE = datetime(2025, 1, 10)
WEEK = date(2024, 12, 29)
MAX_AMOUNT = "9999999999999999.99"


def to_decimal(text):
    return None if text is None else Decimal(text)


def make_sale(catalog_key, amount, day=date(2024, 6, 1), loaded=LOADED):
    return (catalog_key, to_decimal(amount), day, loaded)


def make_fact(asin, tld="com", week=WEEK, direct="1", resold="2", loaded=LOADED):
    return (asin, tld, week, to_decimal(direct), to_decimal(resold), loaded)


def make_staged_lines(feed, name, lines, day=14):
    """Build the staged_lines rows for one file. A None entry leaves a gap in the line numbers."""
    arrived_at = datetime(2025, 1, day)
    return [
        (name, line_no, feed, arrived_at, line)
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


FACT_HEADER = "asin,tld,week_beginning,sales_1p,sales_3p"

STAGED_LINES = [
    *make_staged_lines(
        "facts",
        "a b+c%20[1].csv",
        [FACT_HEADER, "A,com,2024-12-29,7,", "N,com,2025-01-05,1.5,2", "", ",,,,"],
    ),
    *make_staged_lines(
        "facts",
        "größe.csv",
        [
            None,
            "N,com,2025-01-05,,9",
            None,
            None,
            "N,com,2025-1-5,1,1",
            "N,,0001-01-01,1,1",
        ],
    ),
    *make_staged_lines(
        "facts",
        "_late.csv",
        [
            FACT_HEADER,
            f"N,com,2025-01-05,{MAX_AMOUNT},{MAX_AMOUNT}",
            '"Q",com ,2025-01-05,-0.1,',
        ],
        18,
    ),
    *make_staged_lines("facts", "007", [FACT_HEADER], day=17),
    *make_staged_lines(
        "facts",
        "bad.csv",
        [
            FACT_HEADER,
            FACT_HEADER,
            "A;com",
            "A,com,2024-02-30,1,1",
            "A,com,0000-01-01,1,1",
        ],
    ),
    *make_staged_lines(
        "facts",
        "worse.csv",
        [
            "",
            "A,com,,1.234,1",
            "A,com,, 1,1",
            "A,com,,1e3,1",
            "A,com,,١,1",
            "A,com,,1,1,",
        ],
    ),
    *make_staged_lines(
        "facts_piped",
        "p.txt",
        ["Sales", "A|B", "A|com", "B|de|2024-01-07|1|2|extra", "C|de|soon", "|", "a,b"],
    ),
    *make_staged_lines(
        "extract",
        "extract.csv",
        [
            "client_id,track_item,asin,total_sales",
            *["1,Needs Review,X,25"] * 4,
            "2,,a,10",
            "2,Needs Review,b,-30",
            "2,Needs Review,c,",
            '3,"Vendor Central, ""own""",,5',
            '3,"broken,X,5',
            ",Needs Review,X,1",
            "x,Needs Review,X,1",
            "1,Needs Review,H,900",
            "4,Needs Review,X,$5",
        ],
    ),
    *make_staged_lines(
        "picks",
        "old.csv",
        [
            "Notes,asin,client_id,asin",
            '"a, ""b""",A,1,Z',
            ",,,",
            "x,A,one,Z",
            "x,A",
            '"x,A,1,Z',
        ],
    ),
    *make_staged_lines("picks", "keyless.csv", ["Client ID,asin", "1,A"]),
    *make_staged_lines("picks", "headless.csv", [None, "client_id,asin", "1,A"]),
    *make_staged_lines(
        "uploads",
        "status.csv",
        ["CatalogKey,Status", '1,"Held, ""ask"""', "2,", "900,New", ",Keyless", ""],
        15,
    ),
    *make_staged_lines(
        "uploads",
        "earlier.csv",
        ["Asin,Catalog_Key,clientId", "E,1,", "F,900,7", "G,900,8"],
    ),
    *make_staged_lines("uploads", "no_key.csv", ["ClientId,Asin", "5,K", "5,K"]),
    *make_staged_lines("uploads", "key_only.csv", ['"CatalogKey"', "3", "901"]),
    *make_staged_lines("uploads", "acronym.csv", ["ClientID", "1"]),
    *make_staged_lines("uploads", "twice.csv", ["Status,status", "a"]),
    *make_staged_lines(
        "uploads", "ragged.csv", ["CatalogKey,Status", "x,fine", '4,"open']
    ),
    *make_staged_lines(
        "uploads", "value.csv", ["CatalogKey,Status", "4,fine", "4.0,x"]
    ),
    *make_staged_lines("uploads", "blank_name.csv", ["Asin,,Status", "a,b,c"]),
    *make_staged_lines("uploads", "no_header.csv", [None, "Asin"]),
    *make_staged_lines("uploads", "broken_header.csv", ['"Asin']),
    *make_staged_lines("uploads", "header_only.csv", ["Asin"]),
]

TABLES = {
    "client_accounts": [
        (1, "One", "com", 1, 0, 1, None),
        (2, "", "com", 1, None, 1, None),
        (3, None, "de", 1, 0, 10, None),
        (4, "Four", None, 1, 0, 1, None),
        (5, "Five", "com", 1, 1, 1, LOADED),
        (6, "Six", "COM", None, 0, None, None),
        (527, "Denied", "com", 1, 0, 1, None),
    ],
    "client_roster": [
        (2, 1, "Active"),
        (3, 1, "Inactive"),
        (4, 1, "Active"),
        (5, 2, "Active - Review First"),
        (6, 3, "Active"),
        (7, 4, "Active"),
        (8, 5, "active"),
        (9, None, "Active"),
    ],
    "catalog_entries": [
        *[(1, 1, "A", "Needs Review")] * 2,
        (2, 1, "B", "NEEDS\nREVIEW"),
        (3, 1, "B", "Needs Review"),
        (4, 1, None, "Needs Review"),
        (5, 1, "H", "Needs Review"),
        (6, 1, "C", "needs review - vendor-central"),
        (None, 1, "D", "NEEDS REVIEW - SALES REPORT"),
        (7, 1, "E", "Needs Review - Sales Report "),
        (8, 1, "F", "Needs Review - ſales Report"),
        (9, 2, "A", "Needs Review"),
        (10, 2, "😀", "Needs Review - Vendor Central"),
        (10, 2, "\uffff", "Needs Review - Vendor Central"),
        (11, 3, "A", "Needs Review"),
        (11, 3, None, "Needs Review"),
        (12, 4, "A", "Needs Review - Sales Report"),
        (13, 5, "A", "Needs Review"),
        (14, None, "A", "Needs Review"),
        (15, 527, "", "Discontinued"),
        (16, 99, "A ", None),
        (17, 1, "L", "寸" * 40_000),
    ],
    "entry_sales": [
        *[make_sale(1, "101.01")] * 5,
        make_sale(1, None, day=None),
        make_sale(2, "300"),
        make_sale(3, "300"),
        make_sale(3, "0.10", loaded=LOADED_LATE),
        make_sale(4, "400"),
        make_sale(5, "9000"),
        make_sale(8, "5", loaded=datetime(2024, 12, 1)),
        make_sale(9, "10"),
        make_sale(10, "-15.05"),
        make_sale(11, "-1"),
        *[make_sale(12, MAX_AMOUNT)] * 2,
        make_sale(13, "50"),
        make_sale(None, "70"),
    ],
    "pick_history": [
        *[(1, "H", "", date(2024, 1, 1))] * 2,
        (1, None, None, date(2024, 1, 1)),
        (None, "A", "OWN ITEM", date(2024, 1, 1)),
    ],
    "tracker_sheet": [
        (2, " 1/6/2025 ", 1, " 12.5", "1", "3 "),
        (3, "", None, " ", None, ""),
        (4, " ", 2, None, None, None),
        (5, "02/30/2024", None, "$1,204.50", "first", "\t3"),
        (6, "01/06/2025", 1, "-0", "-1", "1234567890123456789"),
        (9, "1/1/0000", None, None, None, None),
    ],
    "weekly_facts": [
        *[make_fact("A")] * 2,
        make_fact("A", direct=None, resold="9", loaded=LOADED_LATE),
        make_fact("A", direct="-5", resold=None, loaded=LOADED_LATE),
        make_fact("A", week=date(2024, 10, 6), direct="101", resold=None),
        make_fact("A", week=date(2024, 10, 5), loaded=datetime(2024, 7, 1)),
        make_fact("A", week=date(2024, 7, 7), direct=None, resold=None),
        make_fact("A", week=None),
        make_fact("A", tld="de", direct=MAX_AMOUNT, resold=MAX_AMOUNT),
        make_fact("B", direct="50"),
        make_fact("C", direct="-20"),
        make_fact("", direct="30"),
        make_fact(None),
        make_fact("A", tld=None),
    ],
    "item_tags": [
        *[("A", "com", "organic", WEEK)] * 2,
        ("A", "com", "bundle", None),
        *[("B", "com", "bundle", WEEK)] * 2,
        ("B", "de", "organic", WEEK),
        ("B", "com", "Organic", WEEK),
        ("A", "de", "a|b", WEEK),
        ("A", "de", "", WEEK),
        ("", "com", "premium", WEEK),
        ("C", "com", None, WEEK),
        (None, None, "orphan", WEEK),
    ],
    "tag_requests": [
        (1, "all", ["organic", "bundle", "bundle"], "com", "2024-12-29", 13),
        (2, "any", ["bundle", "orphan"], "com", "2024-12-29", None),
        (3, "any", ["organic"], "com", "2024-10-6", 2_147_483_647),
        (4, "all", [], "com", "2024-12-29", 1),
        (5, "all", None, "com", "2024-12-29", 1),
        (6, "any", ["organic"], "com", "2024-12-29", -2_147_483_648),
        (7, None, ["organic"], "com", "2024-12-29", 1),
        (8, "any", [None, "nope", "nope", None], "co.uk", "2024-02-30", 1),
        (9, "any", [""], None, "2024-12-29\n", 1),
        (10, "any", ["organic"], "com", None, 1),
    ],
    "staged_lines": STAGED_LINES,
    "web_fetches": odd_pages.FETCHES,
    "crawl_lists": odd_pages.CRAWL_LISTS,
}
