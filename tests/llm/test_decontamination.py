from collections import Counter

from namesake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_prose,
    records,
    table,
)
from tests.support import rows

# Synthetic benchmark questions.
TRIP_TEMPLATE = (
    "{} drives {} {} to the old market and meets {} there. On the way back home {} takes "
    "a detour of {} {}. How far does the car go in total?"
)
ORIGINAL = TRIP_TEMPLATE.format("Tom", 5, "km", "Anna", "Tom", "2.5", "km")
LONG_TEXT = " ".join(f"w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(60))
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (7, ORIGINAL),
    (2, "What is the capital of Peru?"),
    (3, LONG_TEXT),
    (4, " ".join(map(str, range(10, 30)))),
    (5, "yes or no"),
    (6, None),
    (None, "小明有五个苹果他吃了两个还剩下几个"),
]
LEAKS = {
    ORIGINAL: (2, 1, 1.0, 0),
    ORIGINAL.upper().replace(" ", " ,\n"): (2, 1, 1.0, 0),
    TRIP_TEMPLATE.format("Maria", "twelve", "miles", "Li", "Maria", "1,200", "miles"): (
        2,
        1,
        1.0,
        5,
    ),
    "what is the capital of peru": (1, 2, 1.0, 0),
    "What is the capital of Chad?": (1, 2, 1.0, 1),
    " ".join(LONG_TEXT.split()[20:35]): (1, 3, 0.25, 0),
    LONG_TEXT.replace("wea ", "wea inserted ").replace("wza ", ""): (1, 3, 0.9, 0),
    " ".join(map(str, range(10, 30))): (1, 4, 1.0, 0),
    "小明有五个苹果，他吃了两个，还剩下几个？": (1, None, 1.0, 0),
}
CLEAN_TEXTS = [
    # Inconsistent substitutions: one name maps to two values, or two names map to the same value.
    TRIP_TEMPLATE.format("Maria", 12, "miles", "Li", "Omar", 3, "miles"),
    TRIP_TEMPLATE.format("Maria", 12, "miles", "Maria", "Maria", 3, "miles"),
    " ".join(LONG_TEXT.split()[20:32]),
    " ".join(map(str, range(40, 60))),
    "yes or no",
]


def wrap_in_prose(text: str) -> str:
    return f"{make_prose(1, 50)}. {text} {make_prose(2, 50)}"


CONTAMINATED_ROWS = [(n, wrap_in_prose(text)) for n, text in enumerate(LEAKS)]
CLEAN_ROWS = [
    (100 + n, wrap_in_prose(text)) for n, text in enumerate(CLEAN_TEXTS)
] + EDGE_CASE_ROWS
# Contaminated rows that share IDs with clean rows. In the first, the leak ends a long document.
DUPLICATE_ID_ROWS = [
    (9008, f"{make_prose(3, 6000)} {ORIGINAL}"),
    (None, ORIGINAL),
    (None, ORIGINAL),
]


def test_detects_contamination_and_reports_evidence(spark, either_plan):
    documents = table(spark, CONTAMINATED_ROWS + CLEAN_ROWS + DUPLICATE_ID_ROWS)
    actual = find_contamination(documents, table(spark, BENCHMARK_ITEMS, "item_id"))
    assert rows(actual) == rows(
        [(n, True, *evidence) for n, evidence in enumerate(LEAKS.values())]
        + [(doc_id, False, 0, None, None, None) for doc_id, _ in CLEAN_ROWS]
        + [(doc_id, True, *LEAKS[ORIGINAL]) for doc_id, _ in DUPLICATE_ID_ROWS]
    )


def test_detects_value_dense_items_with_substituted_values(spark, either_plan):
    # Synthetic benchmark questions.
    speed_template = "Tom drives {} km in {} hours. What is his average speed?"
    race_template = "Tom runs {} km in {} minutes and {} runs {} km in {} minutes."
    ranking_template = "Tom {} kg, Anna {} kg, Omar {} kg: who wins?"
    mean_template = "What is the mean of {} and 99?"

    def format_numbers(start: int) -> str:
        return ", ".join(map(str, range(start, start + 20)))

    questions = [
        speed_template.format(120, 2),
        race_template.format(5, 30, "Anna", 8, 45) + " Who is faster?",
        ranking_template.format(70, 60, 80),
        mean_template.format(format_numbers(10)),
    ]
    leaks = {
        speed_template.format(90, 3): (0, 1.0, 2),
        race_template.format(6, 35, "Anna", 9, 50) + " Who is faster?": (1, 1.0, 4),
        race_template.format(6, 35, "Anna", 9, 50): (1, 15 / 18, 4),
        race_template.format(6, 35, "Anna", 9, 50).removeprefix("Tom "): (
            1,
            14 / 18,
            4,
        ),
        ranking_template.format(71, 62, 83): (2, 1.0, 3),
        mean_template.format(format_numbers(40)): (3, 1.0, 20),
    }
    clean_texts = [
        race_template.format(6, 35, "Tom", 9, 50) + " Who is faster?",
        f"{format_numbers(40)} and 7",
    ]
    texts = [
        (n, variant)
        for n, text in enumerate([*leaks, *clean_texts])
        for variant in (text, wrap_in_prose(text))
    ]
    expected = [(True, 1, *evidence) for evidence in leaks.values()]
    expected += [(False, 0, None, None, None)] * len(clean_texts)
    documents = table(spark, texts)
    items = table(spark, enumerate(questions), "item_id")
    assert rows(find_contamination(documents, items)) == rows(
        (n, *expected[n]) for n, _ in texts
    )
    filtered_df = drop_contaminated(documents, items).select("doc_id", "text")
    assert rows(filtered_df) == rows(texts[2 * len(leaks) :])


def test_keeps_only_uncontaminated_rows(spark):
    documents = table(spark, CONTAMINATED_ROWS + CLEAN_ROWS + DUPLICATE_ID_ROWS)
    filtered_df = drop_contaminated(documents, table(spark, BENCHMARK_ITEMS, "item_id"))
    assert rows(filtered_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in CLEAN_ROWS
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, BENCHMARK_ITEMS, "item_id")
        ).count()
        == 0
    )
    actual = records(
        find_contamination(table(spark, CONTAMINATED_ROWS), table(spark, [], "item_id"))
    )
    assert [row["contaminated"] for row in actual] == [False] * len(CONTAMINATED_ROWS)
