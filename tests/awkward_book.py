"""A small loan book that covers as many edge cases as its schemas allow.

All data is synthetic and generated for the tests, including the deliberately corrupted CSV lines.
"""

import csv
import io
import math
from random import Random

from lossbook.sources import schemas
from tests.support import day

CLIENTS = [-7, 0, *range(2**40, 2**40 + 3 * 497, 3), 2**62]
DEALER, STRANGERS = CLIENTS[5], [11, 12, 13]
PLACEHOLDER_LOAN = 0
DAYS_PAST_DUE = [
    None,
    -45,
    -30,
    -1,
    0,
    0,
    0,
    0,
    0,
    0,
    1,
    29,
    30,
    30,
    31,
    60,
    61,
    90,
    91,
    400,
]

# Two Unicode forms of one word, and two characters whose UTF-16 order differs from their code-point order.
EDUCATION = [
    None,
    "",
    "School",
    "school",
    "School ",
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff21",
    "\U0001f393",
]
FAMILY = [None, "Single", 'It\'s "complicated", really', "a.b`c\\"]
INCOME = [None, "(missing)", "Pension", "Trade", "Trade", "Trade", "Wage", "Wage"]

SCORECARDS = {
    "champion": [
        ("intercept", 1.3, 1.0),
        ("ext_source_1", -1.1, 0.5),
        ("ext_source_2", -2.0, 0.5),
        ("ext_source_2", -1.5, 0.4),
        ("EXT_SOURCE_3", 0.3, 0.7),
        ("code_gender", -0.2, 1.0),
        ("amt_income_total", -1e-7, 9e4),
    ],
    "challenger": [
        ("intercept", 2.0, 1.0),
        ("ext_source_3", -5.0, 0.45),
        ("days_registration", 1e-5, -300.0),
    ],
    "legacy": [("cnt_children", 0.9, 0.0), ("intercept", -1.7, 1.0)],
    "extreme": [("days_employed", 1.0, 0.0)],
}


def tables() -> dict[str, list[dict]]:
    """Generate deterministic records for every input table."""
    rng = Random(1)
    applications = _generate_applications(rng)
    loan_months = _generate_loan_months(rng, range(1, 260), -30, -1)
    amendments = [
        _generate_application(rng)
        | {
            schemas.CLIENT: rng.choice(
                [DEALER, *rng.sample(CLIENTS[:90] + STRANGERS, 2)]
            )
        }
        for _ in range(240)
    ]
    amendments[0] |= {
        schemas.CLIENT: 99,
        "name_income_type": "Gig",
        "name_family_status": "single",
    }
    terms = [
        (name, *term)
        for name, scorecard_terms in SCORECARDS.items()
        for term in scorecard_terms
    ]
    scenarios = [
        ("mild", 0.5, 3.0),
        ("same", 1.0, 5.0),
        ("twice", 2.0, 1.0),
        ("twice", 2.0, 0.5),
        ("doom", 40.0, 0.1),
    ]
    return {
        "application_train": applications,
        "pos_cash_balance": loan_months,
        "application_feed": _generate_messages(rng, amendments),
        "pos_cash_feed": _generate_messages(
            rng, _generate_loan_months(rng, range(150, 300), -14, 0)
        ),
        "application_csv": _generate_csv_lines(
            rng, [*schemas.APPLICATIONS.names, "remark"], applications + amendments[:9]
        ),
        "pos_cash_csv": _generate_csv_lines(
            rng, schemas.LOAN_MONTHS.names, loan_months
        ),
        "scorecard_terms": [
            dict(zip(schemas.SCORECARD_TERMS.names, (n, *row)))
            for n, row in enumerate(terms)
        ],
        "stress_scenarios": [
            dict(zip(schemas.STRESS_SCENARIOS.names, (n, *row)))
            for n, row in enumerate(scenarios)
        ],
    }


def _generate_application(rng: Random) -> dict:
    values = {
        "flag_own_realty": rng.choice(["Y", "Y", "N", "y", "Y ", ""]),
        "cnt_children": rng.randrange(4),
        "amt_income_total": rng.choice(
            [0.0, 2e7, *[rng.randrange(1, 400) * 500.0] * 20]
        ),
        "amt_credit": rng.choice([0.0, *[round(rng.uniform(1e3, 9e5), 2)] * 15]),
        "amt_annuity": round(rng.uniform(100, 5e4), 2),
        "days_birth": -rng.randrange(7000, 25000),
        "days_employed": rng.choice([365243, 0, *[-rng.randrange(9000)] * 5]),
        "days_registration": -float(rng.randrange(9000)),
        "occupation_type": rng.choice(
            [" padded ", "#1", "tab\there", "nul\0\r\uffff", 'long, "quoted" ' * 400]
        ),
        "region_rating_client": rng.randint(1, 3),
        "ext_source_1": rng.choice([None, rng.random()]),
        "ext_source_2": rng.random(),
        "ext_source_3": rng.random(),
        "obs_30_cnt_social_circle": float(rng.randrange(6)),
        "def_30_cnt_social_circle": 2.0,
    }
    categories = dict(
        zip(schemas.CATEGORY_INPUTS, map(rng.choice, (EDUCATION, FAMILY, INCOME)))
    )
    return {
        name: value for name, value in values.items() if rng.random() > 0.07
    } | categories


def _generate_applications(rng: Random) -> list[dict]:
    """Generate applications where every third client has identical inputs and only a few have bureau enquiry data."""
    shared_inputs = _generate_application(rng) | {
        "ext_source_2": 0.45,
        "name_income_type": "Wage",
    }
    applications = []
    for index, client in enumerate(CLIENTS):
        inputs = _generate_application(rng) if index % 3 else shared_inputs
        default_prob = 1 / (1 + math.exp(5 * inputs.get("ext_source_2", 0.5) - 1.8))
        enquiries = (
            {"amt_req_credit_bureau_year": float(index % 7)} if index % 60 == 1 else {}
        )
        applications.append(
            inputs
            | enquiries
            | {schemas.CLIENT: client, "target": int(rng.random() < default_prob)}
        )
    return rng.sample(applications, len(applications))


def _generate_loan_months(
    rng: Random, loans: range, first_month: int, last_month: int
) -> list[dict]:
    """Generate loan months with gaps, duplicates, conflicts and client changes.

    A placeholder loan skews the data by holding a third of the rows.
    """
    borrowers, reports = CLIENTS[:300] + STRANGERS, []
    for loan in loans:
        client = rng.choice([DEALER, *rng.sample(borrowers, 2)])
        start_month = rng.randint(first_month, last_month)
        for month in range(
            start_month, min(start_month + rng.randint(1, 9), last_month + 1)
        ):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
                reports.append(
                    (
                        loan,
                        client if rng.random() > 0.1 else rng.choice(borrowers),
                        month,
                    )
                )
    reports += [
        (PLACEHOLDER_LOAN, rng.choice(borrowers), rng.randint(first_month, last_month))
        for _ in reports[::2]
    ]
    statuses = [None, "Active", " Active", "Done, at last"]
    records = [
        dict(
            zip(
                schemas.LOAN_MONTHS.names,
                (*report, 6.0, None, rng.choice(statuses), dpd, dpd and dpd // 2),
            )
        )
        for report, dpd in zip(reports, rng.choices(DAYS_PAST_DUE, k=len(reports)))
    ]
    records += rng.choices(records, k=80)
    return rng.sample(records, len(records))


def _generate_messages(rng: Random, records: list[dict]) -> list[dict]:
    """Generate messages with tied send times, out-of-order arrivals and duplicate deliveries."""
    messages = []
    for index, record in enumerate(records):
        sent = rng.randrange(0, 300, 12) + rng.choice([0, 0, 3, 6.99999])
        received = sent + rng.choice([0, 0.5, 1, 1.00001, 60, 200])
        messages.append(
            record
            | {
                "message_id": 2**33 + index,
                "sent_at": day(sent),
                "received_at": day(received),
            }
        )
    return messages + rng.choices(messages, k=20) + messages[:1] * 60


def _generate_csv_lines(
    rng: Random, col_names: list[str], records: list[dict]
) -> list[dict]:
    """Generate one CSV line per record, plus copies of some with a corrupted field or line."""
    edge_cases = [
        "",
        "NA",
        "NaN",
        '""',
        '"NA"',
        "nan",
        "null",
        "1",
        '"1"',
        "01",
        "-0",
        "2",
        "+1",
        " 1",
        "1 ",
        "1.0",
        "1.",
    ]
    edge_cases += [
        ".5",
        "-.5e-3",
        "1E+2",
        "1e999",
        "1e",
        "-",
        ".",
        "1d",
        "0x1",
        "Infinity",
        '"1,000"',
        "1,000",
        "\u0661",
    ]
    edge_cases += [
        "2147483647",
        "2147483648",
        "-2147483648",
        str(2**63 - 1),
        str(2**63),
        "9" * 400,
        "0" * 30 + "1",
    ]
    edge_cases += [
        '"',
        'a"b',
        '"a"b',
        '"a""b"',
        '""""',
        '"a" ',
        '"a\\"',
        "2025-01-31",
        "NA!",
        '"NaN"',
    ]
    edge_cases += [
        f"a{chr(0xFFFF)}b",
        f'"a{chr(0xFFFF)}b"',
        "a\0b",
        '"a\0""b"',
        "a\rb",
        '" a "',
    ]

    def to_csv_line(values: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        return buffer.getvalue().removesuffix("\r\n")

    rows = [
        [record.get(name, 0 if name == "target" else None) for name in col_names]
        for record in records
    ]
    header = ",".join(col_names).upper()
    lines = [to_csv_line(row) for row in rows]
    for value in edge_cases:
        for index in (0, 1, 3, 5, 6, 7):
            row = rng.choice(rows)
            lines.append(
                to_csv_line([*row[:index], "@", *row[index + 1 :]]).replace("@", value)
            )
    lines += [
        "",
        " ",
        header,
        "WARN export interrupted",
        lines[0][:9],
        lines[1] + ",",
        lines[2] + "\r",
    ]
    lines += lines[3:4] * 50
    rng.shuffle(lines)
    files = {
        "b.csv": [header, *lines[::2]],
        "B.csv": [lines[0], *lines[1::2]],
        "empty.csv": [header],
    }
    entries = [
        (name, line_no, text)
        for name, content in files.items()
        for line_no, text in enumerate(content, start=1)
    ]
    line_ids = rng.sample(range(10**6), len(entries))
    return [
        dict(zip(schemas.CSV_LINES.names, (line_id, *entry)))
        for line_id, entry in zip(line_ids, entries)
    ]
