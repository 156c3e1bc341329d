"""Edge-case rows for every rule. All data, including the chat replies, is synthetic."""

import json
from datetime import UTC, datetime, timedelta

BIG_INT = 2**53 + 1
NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)
END_OF_DAY = datetime(2025, 3, 10, 23, 59, 59, 999999, tzinfo=UTC)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)

ACME = ("Acme Corporation", "12 Main Street", "Springfield", "02134", None, "anvils")
UPPERCASE_ACME = (
    "ACME CORPORATION!",
    "12 MAIN STREET",
    " springfield ",
    " 2134",
    "",
    "anvils",
)
ALL_NULLS = (None,) * 6
BLANKS = ("", "  ", None, "000", " ", "")
SYMBOLS = ("---", "\t", "\u00a0", "0", "|", "🍇")
NON_ASCII = (
    "Café Ölwerk 🍇",
    "Straße 1",
    "Мосty",
    "AB1",
    "n/a",
    'say "%s" {context} \\ \r\n, ok',
)
DECOMPOSED = ("Cafe\u0301 O\u0308lwerk", "Strasse 1", "МОСTY", "AB1", "n/a", None)
ONLY_POSTAL = (None, None, None, "02134", None, None)
LONG_RECORD = (
    "Longwinded Ltd",
    None,
    "Springfield",
    "02134",
    None,
    "sells anvils and rope; " * 120,
)
LONG_RECORD_EDITED = (*LONG_RECORD[:5], "sells anvils and soap; " * 119 + "é" * 400)

MASTER_RECORDS = [
    (-7, *ACME),
    (0, *ACME),
    *((800_000 + i, *ACME) for i in range(7)),
    (800_010, *ALL_NULLS),
    (800_011, *BLANKS),
    (800_012, *SYMBOLS),
    (800_013, *ONLY_POSTAL),
    (800_014, *LONG_RECORD),
    (800_015, *NON_ASCII[:3], "ab1", *NON_ASCII[4:]),
    (BIG_INT, *NON_ASCII),
]

INCOMING_RECORDS = [
    (-5, 1, None, NOON, *UPPERCASE_ACME),
    (700_001, 1, NOON, NOON, *ACME[:4], "+1 555", ACME[5]),
    (700_002, 1, NOON, END_OF_DAY, *ACME[:4], " +1 556 ", ACME[5]),
    (700_003, 1, None, END_OF_DAY + TICK, *ALL_NULLS),
    (700_004, 2, NOON, NOON, *BLANKS),
    (700_005, 2, NOON, NOON, *SYMBOLS),
    (700_006, 2, END_OF_DAY, NOON, *DECOMPOSED),
    (700_007, 2, NOON, NOON + 24 * 7 * HOUR, *LONG_RECORD_EDITED),
    (700_008, 3, NOON, NOON, None, ACME[0], *ACME[2:]),
    (700_009, 3, NOON, NOON, ACME[0], None, *ACME[2:]),
    (BIG_INT, 3, NOON, NOON, *NON_ASCII),
]

MASTER_REVISION = [
    (-7, *ACME),
    (-7, *ACME),
    (0, *ACME[:4], "", ACME[5]),
    (800_000, *ACME),
    (800_000, *UPPERCASE_ACME),
    (800_010, *ALL_NULLS),
    (900_000, *ACME),
    (900_000, *ALL_NULLS),
    (BIG_INT + 5, *SYMBOLS),
    (None, *ALL_NULLS),
    (None, *ALL_NULLS),
    (None, *BLANKS),
]

MASTER_CHANGES = [
    (-7, 0, "update", NOON - HOUR, NOON, *UPPERCASE_ACME),
    (0, 9, "insert", NOON + HOUR, NOON, *NON_ASCII),
    (0, 8, "delete", NOON + TICK, END_OF_DAY, *ACME),
    (0, 8, "delete", NOON + TICK, END_OF_DAY, *ACME),
    (0, 3, "update", NOON, END_OF_DAY, *ACME),
    (800_001, 5, "delete", NOON, NOON, *ALL_NULLS),
    (800_001, 4, "update", END_OF_DAY, END_OF_DAY, *LONG_RECORD),
    (800_002, 4, "DELETE", NOON, NOON, *BLANKS),
    (800_003, 4, "update", NOON, NOON, *ACME),
    (900_001, -2, "update", NOON, NOON, *DECOMPOSED),
    (900_002, BIG_INT, "delete", NOON, NOON, *ACME),
]

CANDIDATE_PAIRS = [
    *(
        (record[0], master[0], 0.8)
        for record in INCOMING_RECORDS[:3]
        for master in MASTER_RECORDS
    ),
    *((record[0], 800_012, -0.25) for record in INCOMING_RECORDS[3:]),
    (700_006, BIG_INT, 0.123456),
    (700_006, BIG_INT, 0.123456),
    (700_006, 999_999, 1.0),
    (700_007, 800_014, 0.0),
    (BIG_INT, BIG_INT, 12.5),
    (999_999, 0, 0.9),
]


def verdict(**overrides) -> str:
    fields = {
        "document_id": 0,
        "similarity_score": 0.8,
        "confidence_score": 0.285,
        "reason": "ok",
    }
    return json.dumps(fields | overrides)


_REPLIES = [
    (-5, None, None),
    (-5, None, verdict() + " That is all."),
    (-5, None, verdict() + verdict()),
    (-5, None, f" \n{verdict(document_id=0.0, reason='', extra={'reason': 1})}\t"),
    (-5, None, verdict(document_id="-7")),
    (-5, 0, verdict(similarity_score=0.800001)),
    (-5, -7, verdict(similarity_score=0.800002, document_id=-7)),
    (700_001, None, verdict(document_id=0.5)),
    (700_001, None, verdict(document_id=True)),
    (700_001, None, verdict(document_id=2**63)),
    (700_001, 0, verdict(confidence_score="0.5")),
    (700_001, 0, verdict(confidence_score=1.0000001)),
    (700_001, 0, verdict(confidence_score=1, reason='a "b"\n🍇')),
    (700_002, None, verdict(reason=7)),
    (700_002, None, "null"),
    (700_006, None, verdict(document_id=999_999, confidence_score=0)),
    (BIG_INT, None, verdict(document_id=BIG_INT)),
    (999_999, None, verdict()),
]

MODEL_REPLIES = 2 * [
    (
        600_000 + i,
        record_id,
        "listwise" if master_id is None else "pairwise",
        master_id,
        1,
        "chat-odd",
        NOON + [0 * HOUR, HOUR, HOUR + TICK][i % 3],
        None,
        reply,
    )
    for i, (record_id, master_id, reply) in enumerate(_REPLIES)
]

MATCH_LABELS = [
    (500_002, -5, 0, True, NOON),
    (500_001, -5, 0, False, END_OF_DAY),
    (500_003, -5, -7, False, NOON),
    (500_004, 700_001, 0, True, NOON),
    (500_005, 700_003, 800_010, True, NOON),
    (500_006, 999_998, 0, True, NOON),
]

_RAMP = [float(n) for n in range(64)]
_INVALID_VECTORS = [None, [], [0.0] * 64, _RAMP[:63], [*_RAMP, 1.0]] + [
    [*_RAMP[:63], invalid_value]
    for invalid_value in (None, float("nan"), float("-inf"))
]
_VALID_VECTORS = [_RAMP, [1e30 * n for n in _RAMP], [-1e-30 * n for n in _RAMP]]
MASTER_VECTORS = [
    (row[0], v) for row, v in zip(MASTER_RECORDS, _VALID_VECTORS + _INVALID_VECTORS)
]
INCOMING_VECTORS = [
    (row[0], v) for row, v in zip(INCOMING_RECORDS, _VALID_VECTORS + _INVALID_VECTORS)
]

SEARCH_REQUESTS = [
    (1001, "acme", 2**31 - 1, " SPRINGFIELD "),
    (1002, "acme", -1, None),
    (1003, "?!", None, None),
    (1004, "café", 2, "nowhere"),
    (1005, "x", 5, "  "),
]


def _make_line_rows(first_id: int, *files: list[str | None]) -> list[tuple]:
    return [
        (first_id + file_index, 2 * line_no, line)
        for file_index, lines in enumerate(files)
        for line_no, line in enumerate(lines)
        if line is not None
    ]


_STRAY_QUOTES = ['a"b,,,,,', '"a"b,,,,,', ' "a",,,,,', '"open,,,,,']
_MALFORMED_LINES = ["", ",,,,,", '"","",,,,""', *_STRAY_QUOTES, ",,,,,,"]

MASTER_CSV = _make_line_rows(
    900,
    [
        '\u00a0COMPANY name\t,street,city,"postal,code",phone,description',
        '" Acme, ""A"" Inc ",12 Main Street,Springfield,02134,,anvils',
        *4 * ["Acme Corporation,12 Main Street,Springfield,02134,,anvils"],
        *_MALFORMED_LINES,
    ],
    ["id,company_name,street,city,postal_code,phone,Content", "1,a,b,c,d,e,f"],
    [None, "headless,,,,,"],
    ['company_name,"street', "a,b"],
)

INCOMING_CSV = _make_line_rows(
    900,
    ["Company Name,street,city,postal code,phone,description", *_MALFORMED_LINES],
    [
        "int,big,huge,real,flag,day,instant,no day,no instant,padded,none",
        "+007,2147483648,9223372036854775808,1e-3,TRUE,2024-02-29,2024-02-29,2023-02-29,"
        "2024-01-01 24:00:00, 1,",
        '-2147483648,1,1,.5,false,,2024-01-01 23:59:59,2024-01-01,2024-01-01,1,""',
    ],
    ["Firma,Ort", "Acme Corporation,Springfield"],
    ["PHONE,Firma", ",Acme Corporation"],
    ["", "Acme", " ", '""'],
    [",_c0", "a,b"],
    ["only a header"],
)

TABLES = {
    "master_csv": MASTER_CSV,
    "incoming_csv": INCOMING_CSV,
    "master_records": MASTER_RECORDS,
    "master_revision": MASTER_REVISION,
    "master_changes": MASTER_CHANGES,
    "incoming_records": INCOMING_RECORDS,
    "master_vectors": MASTER_VECTORS,
    "incoming_vectors": INCOMING_VECTORS,
    "candidate_pairs": CANDIDATE_PAIRS,
    "model_replies": MODEL_REPLIES,
    "match_labels": MATCH_LABELS,
    "search_requests": SEARCH_REQUESTS,
}
