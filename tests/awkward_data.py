"""Generate a small landing folder of edge-case data. All names, addresses and malformed text are synthetic.

Values are sampled from short lists to produce duplicate keys, version ties and one hot key.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import NAN, write_source
from tierlake.history.review import REVIEW_COMMITS, REVIEW_REFS, REVIEW_VERSIONS
from tierlake.history.tables import COMMITS, CUSTOMERS, ORDERS, REFS
from tierlake.sources import landing

CUSTOMER_IDS = ["C1", "C1", "C1", "C2", "C3", "c3", " C3", "C4", "C5", "C6", ""]
AMOUNTS = [
    10.0,
    10.0,
    99.99,
    0.001,
    1000.0,
    1000.01,
    250.5,
    42.0,
    1e15,
    0.0,
    -0.0,
    -5.0,
    NAN,
]
STATUSES = [
    "completed",
    "completed",
    "pending",
    "\t Completed\n",
    "\xa0REFUNDED\u3000",
    "",
    'a,"b"\\',
    "x\u200b",
    "É\r\n",
]
EMAILS = [
    "A@Shop.Test",
    "b@shop.test",
    "A@b@Shop.Test",
    "nobody",
    "a@",
    "a@x.test\n",
    "a@x\nb@Y.test",
    "",
    " c@d.e ",
]
NAMES = ["Ada", "ada", "Zoë", 'O"Neil, Jr.', "line\nbreak", "back\\slash", "", "名前"]
DAYS = [
    date(2024, 5, 1),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 7, 31),
    date(2024, 9, 15),
]
DAYS += [date(2024, 11, 30), date(2024, 12, 1), date(2024, 12, 30), date(2024, 12, 31)]
# The third timestamp falls in the US Pacific daylight saving gap, so it does not exist in that time zone.
TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
]
TIMESTAMPS += [
    datetime(2024, 3, 10, 3, 15),
    datetime(2024, 6, 1),
    datetime(2024, 6, 30, 23),
    datetime(1970, 1, 1),
]


def _choice_or_null(rng, values, null_rate=0.03):
    return None if rng.random() < null_rate else rng.choice(values)


def orders(rng, count=240):
    ids = (
        ["HOT"] * 25
        + [f"O{n}" for n in range(50)]
        + ["", "o1", "O\U0001f600", "O\uffff"]
    )
    columns = (ids, CUSTOMER_IDS, TIMESTAMPS, AMOUNTS, STATUSES, TIMESTAMPS[:4])
    rows = [
        (*(_choice_or_null(rng, values) for values in columns), rng.choice(DAYS))
        for _ in range(count)
    ]
    return rows + rows[:20]


def customers(rng, count=40):
    columns = (
        [*CUSTOMER_IDS[:-2], "C7", "C8", "C9"],
        NAMES,
        EMAILS[:3] * 3 + EMAILS,
        TIMESTAMPS[:3],
        [True, False],
    )
    rows = [
        (*(_choice_or_null(rng, values) for values in columns), rng.choice(DAYS))
        for _ in range(count)
    ]
    return rows + rows[:5]


def _build_csv_lines(header, valid_lines, invalid_lines):
    columns = header.split(",")
    files = {
        "sound.csv": [header, *valid_lines, valid_lines[0]],
        "header only.csv": [header],
        "renamed.csv": [header.replace(columns[3], "other"), *valid_lines],
        "swapped.csv": [
            ",".join([columns[3], *columns[1:3], columns[0], *columns[4:]]),
            *valid_lines,
        ],
        "repeated name.csv": [
            f'{header},"{columns[3]}",',
            *(f"{line},7," for line in valid_lines),
            valid_lines[0],
        ],
        "open quote.csv": [f'"{header}', *valid_lines],
        "numbers.csv": [
            "a,b,c,d",
            "1,9223372036854775808,TRUE,",
            "-7,1,false,",
            "007,2,False,",
        ],
        **{
            f"bad-{i}.csv": [header, valid_lines[0], line]
            for i, line in enumerate([*invalid_lines, "", header])
        },
    }
    lines = [
        (name, line_number, line)
        for name, content in files.items()
        for line_number, line in enumerate(content, 1)
    ]
    return [
        *lines,
        ("no line one.csv", 2, valid_lines[0]),
        ("sound.csv", 10**12, valid_lines[1]),
    ]


def make_order_lines():
    ts = "2024-03-10T02:30:00"
    valid_lines = [
        f"O1,C1,{ts},10.5,completed,{ts}.123456",
        f'"O2","C,""2""",{ts}.5,"-0",\t Padded ,{ts}',
        f'O3,C\\,{ts},007,"{"long, ""text"" " * 2000}",{ts}',
    ]
    invalid_lines = [
        f"O4,C1,{ts},1,ok",
        f"O4,C1,{ts},1,ok,{ts},",
        f'O4,"",{ts},1,ok,{ts}',
        f'O"4,C1,{ts},1,ok,{ts}',
    ]
    invalid_lines += [
        f'"O4"x,C1,{ts},1,ok,{ts}',
        f'O4,C1,{ts},1,"ok,{ts}',
        f"O4,C1,2023-02-29T00:00:00,$1,ok,{ts}",
    ]
    invalid_lines += [
        f"O4,C1,{ts},{amount},ok,{ts}"
        for amount in ("1.", ".5", "+1", "1e3", " 1", "NaN", "\uff11")
    ]
    invalid_lines += [
        f"O4,C1,{ts},1,ok,{created_at}"
        for created_at in (f"{ts}.1234567", f"{ts}Z", "2024-01-01T24:00:00", f"{ts}\r")
    ]
    return _build_csv_lines(
        "order_id,customer_id,order_date,total_amount,status,created_at",
        valid_lines,
        invalid_lines,
    )


def make_customer_lines():
    valid_lines = [
        'C1,"O""Neil, Jr.",no address,2024-01-01T00:00:00,TRUE',
        "C2, Zoë\\,a@b.test,2024-02-29T23:59:59.9,fAlSe",
    ]
    invalid_lines = [
        f"C3,Ada,a@b.test,2024-01-01T00:00:00,{flag}"
        for flag in ("yes", "1", " true", "t")
    ]
    return _build_csv_lines(
        "customer_id,name,email,signup_date,is_active", valid_lines, invalid_lines
    )


def make_json_lines():
    valid_record = {
        "customer_id": "C1",
        "name": 'Zoë "Z"',
        "email": "",
        "signup_date": "2024-03-10T02:30:00",
        "is_active": False,
    }
    overrides = [
        {},
        {"address": {"name": 1}, "tags": [1.5e300]},
        {"name": None},
        {"name": 7},
        {"name": {}},
    ]
    overrides += [
        {"is_active": "true"},
        {"is_active": 1},
        {"signup_date": "2024-02-30T00:00:00"},
    ]
    overrides += [{"signup_date": "2024-01-01T00:00:00.5"}, {"NAME": 3}]
    text = json.dumps(valid_record)
    lines = [json.dumps({**valid_record, **override}) for override in overrides]
    lines += [
        f" {text} ",
        text[:-1],
        f"{text} x",
        text + text,
        f"{text},{text}",
        f"[{text}]",
        f'{text},"x"] [',
    ]
    lines += [
        text.replace('"name"', '"Name"'),
        text.replace('"C1"', "'C1'"),
        "",
        "null",
        "<html>",
        '"text"',
    ]
    return [
        ("responses.json", line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]


def make_users(rng):
    ids = [
        "7",
        "007",
        " +7\xa0",
        "-7",
        "12.0",
        "\uff17",
        "9223372036854775807",
        "9223372036854775808",
        "",
        " ",
        "1",
    ]
    emails = ["same@x.test"] * 6 + [
        " SAME@x. test\n",
        "a@b",
        "@b.c",
        "a@.c",
        "a@c.",
        "a@..c",
        "a@b@c.d",
        "",
        "\u3000",
    ]
    emails += ["stored@x.test", "e" * 248 + "@x.test", "f" * 249 + "@x.test"]
    ages = ["0", "120", "121", "-1", " 30 ", "12.7", "n/a", "", "99999999999", "9" * 30]
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-02-30 00:00:00",
        " 2024-01-01 00:00:00",
        "2024-01-01T00:00:00",
        "",
        " ",
    ]
    rows = [
        (
            "messy",
            *(
                _choice_or_null(rng, values, 0.1)
                for values in (ids, emails, ages, timestamps)
            ),
        )
        for _ in range(60)
    ]
    rows += [
        ("a/b=%", str(100 + n // 2), f"chain{(n + 1) // 2}@x.test", "5", None)
        for n in range(40)
    ]
    for upload, n_invalid in (("just enough", 1), ("Just Enough", 2), ("", 0)):
        start_id = len(rows) * 1000
        rows += [
            (
                upload,
                str(start_id + n),
                f"u{start_id + n}@x.test",
                "200" if n < n_invalid else "n/a",
                "?",
            )
            for n in range(20)
        ]
    rng.shuffle(rows)
    return [(i * 10**9 - 5, *row) for i, row in enumerate(rows)]


def make_rules():
    rules = [
        ("raw_orders", "total_amount", "range", low, high)
        for low, high in ((None, None), (0.0, NAN), (10.0, 1000.0))
    ]
    rules += [
        ("raw_orders", "status", "max_length", 99.0, high)
        for high in (None, NAN, 8.5, -1.0)
    ]
    rules += [
        ("raw_orders", column, rule_type, None, None)
        for column in ("total_amount", "STATUS", None)
        for rule_type in ("unique", "not_null")
    ]
    rules += [
        ("raw_customers", "is_active", rule_type, 0.0, 1.0)
        for rule_type in ("unique", "range", "max_length", "Unique")
    ]
    rules += [("other", "name", "not_null", None, None), rules[0]]
    return [
        (rule_id, *rule, None if rule_id == 2 else f"rule {rule_id}")
        for rule_id, rule in enumerate(rules)
    ]


def history(rng, n_commits=40, corrupt=True):
    """Generate commits, refs and both change logs. ``corrupt`` adds unknown parents, cycles and dangling refs."""
    ids = rng.sample(range(-50, 10**6), n_commits)
    commits = []
    for i, commit_id in enumerate(ids):
        parent = ids[max(0, i - rng.choice([1, 1, 1, 2, 3]))] if i else None
        merge_parent = rng.choice(ids[:i]) if i and rng.random() < 0.15 else None
        committed_at = datetime(2024, 8, 1) + timedelta(
            days=i // 2 + rng.choice([0, 0, 0, 9])
        )
        commits.append(
            [
                commit_id,
                parent,
                merge_parent,
                committed_at,
                _choice_or_null(rng, ["ann", "Ann"], 0.2),
                _choice_or_null(rng, ["", "load"], 0.2),
            ]
        )
    if corrupt:
        commits[0][1] = ids[rng.randrange(4, n_commits // 2)]
        commits[-3][1], commits[-4][2] = 10**9, 10**9
        commits.append([10**7, 10**7, None, datetime(2024, 1, 1), None, None])
    # Branch dev from an early commit so that dev and main diverge.
    dev_ids = [10**8 + i for i in range(4)]
    for commit_id, parent in zip(dev_ids, [ids[n_commits // 3], *dev_ids]):
        commits.append([commit_id, parent, None, datetime(2024, 10, 1), "bo", "work"])
    heads = {
        "main": ids[-1],
        "dev": dev_ids[-1],
        "staging": dev_ids[1],
        "same": ids[-1],
        "old": ids[2],
        "side": ids[-3],
    }
    tags = {"v2": ids[n_commits // 4], "v3": ids[n_commits // 2], "v4": ids[-6]}
    if corrupt:
        heads.update(lost=10**9, loop=10**7)
    refs = [
        (name, ref_type, commit)
        for ref_type, targets in (("BRANCH", heads), ("TAG", tags))
        for name, commit in targets.items()
    ]

    def make_log(keys, *columns):
        return [
            (
                commit_id,
                key,
                rng.random() < 0.2,
                *(_choice_or_null(rng, values, 0.08) for values in columns),
            )
            for commit_id in [*(commit[0] for commit in commits), 10**9 + 1]
            for key in rng.sample(keys, rng.choice([0, 1, 3, 6]))
        ]

    order_log = make_log(
        [f"O{n}" for n in range(14)] + [""],
        ["C1", "C2"],
        TIMESTAMPS[:1],
        [1.5, 1.5, NAN, 0.0],
        ["ok"],
    )
    return (
        commits,
        refs,
        order_log,
        make_log(
            [f"C{n}" for n in range(6)], NAMES[:2], EMAILS[:1], TIMESTAMPS[:1], [True]
        ),
    )


def write_history(folder, commits, refs, order_log, customer_log):
    for table, rows in (
        (COMMITS, commits),
        (REFS, refs),
        (ORDERS.log, order_log),
        (CUSTOMERS.log, customer_log),
    ):
        write_source(folder, table, rows)
    combined_log = [
        (commit_id, key, True, is_deleted, *values, *[None] * 4)
        for commit_id, key, is_deleted, *values in order_log
    ]
    combined_log += [
        (commit_id, key, False, is_deleted, *[None] * 4, *values)
        for commit_id, key, is_deleted, *values in customer_log
    ]
    for table, rows in (
        (REVIEW_COMMITS, commits),
        (REVIEW_REFS, refs),
        (REVIEW_VERSIONS, combined_log),
    ):
        write_source(folder, table, rows)


def write_landing_folder(folder, seed=1, empty=False):
    """Write all source tables to ``folder``. If ``empty`` is set, write them with no rows."""
    rng = random.Random(seed)
    sources = {
        landing.ORDER_FEED: orders(rng),
        landing.CUSTOMER_FEED: customers(rng),
        landing.ORDER_CSV_LINES: make_order_lines(),
        landing.CUSTOMER_CSV_LINES: make_customer_lines(),
        landing.CUSTOMER_JSON_LINES: make_json_lines(),
        landing.PARTNER_CSV_LINES: [
            ("p.csv", 1, "ref;email;amount;placed;note"),
            ("p.csv", 2, 'R1;a@b.test;;;"open'),
        ],
        landing.USER_UPLOADS: make_users(rng),
        landing.STORED_USERS: [
            (1, "stored@x.test", None, None),
            (-(2**63), "Stored@x.test ", 121, TIMESTAMPS[2]),
            (3, "", 0, None),
        ],
        landing.CHECK_RULES: make_rules(),
    }
    for table, rows in sources.items():
        write_source(folder, table, [] if empty else rows)
    write_history(folder, *([[]] * 4 if empty else history(rng)))
    return str(folder)
