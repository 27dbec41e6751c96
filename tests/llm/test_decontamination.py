import random

from pyspark.sql.functions import lit

from dialhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
    build_template,
    tokenize,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import to_multiset, collect_multiset

# A synthetic benchmark question with slots for names, numbers and units.
QUESTION_TEMPLATE = "{0} walks {1} {2} to school and {3} walks {4} {5}. How many more {6} does {7} walk than {8}?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 2, "miles", "miles", "Tom", "Ann"
)


def test_numbers_names_and_units_become_typed_placeholders(spark):
    text = lit("If Zoë pays $1,200.50 for twelve kg, what's the USA price?")
    assert " ".join(
        spark.range(1).select(build_template(tokenize(text))).first()[0]
    ) == ("if <name> pays <unit> <number> for <number> <unit> what s the usa price")


def test_flags_substituted_values_only_when_slots_are_consistent(
    either_spark, make_table
):
    texts = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.lower(),
        BENCHMARK_ITEM.upper().replace(" ", "\n "),
        QUESTION_TEMPLATE.format(
            "Ravi", 7.5, "km", "Mei", "four", "km", "km", "Ravi", "Mei"
        ),
        QUESTION_TEMPLATE.format(
            "Ravi", 7, "km", "Mei", 7, "hours", "feet", "Olga", "Juan"
        ),
        BENCHMARK_ITEM[:46],
        "Tom walks 3 miles to work while Ann cycles 2 miles. Who of the two is home first, Tom or Ann?",
    ]
    rows = [
        (doc_id, f"{generate_text(20, 1)}. {text} {generate_text(20, 2)}")
        for doc_id, text in enumerate(texts)
    ]
    benchmark_df = make_table("benchmark", [(9, BENCHMARK_ITEM)], either_spark)
    docs_df = make_table("documents", rows, either_spark)
    flagged_rows = flag_contaminated(docs_df, benchmark_df).orderBy("doc_id").collect()
    assert [
        (row.contaminated, row.item_id, row.coverage, row.first_token)
        for row in flagged_rows
    ] == [*[(True, 9, 1.0, 20)] * 4, *[(False, None, None, None)] * 3]
    assert [row.changed_slots for row in flagged_rows[:4]] == [0, 0, 0, 5]


def test_items_of_mostly_numbers_and_names_only_match_verbatim(
    either_spark, make_table
):
    # Synthetic benchmark questions.
    arithmetic = "What is 12 + 7 * 3 - 4 / 2 + 18 - 5?"
    title_case = (
        "Which Northern River Flows Through Old Zembla Before Reaching Lake Orlo?"
    )
    series = "find the next term: " + " ".join(map(str, range(100, 130)))
    mixed_case = title_case.replace("Flows Through", "flows through")
    contaminated = [
        arithmetic,
        title_case,
        title_case.upper(),
        mixed_case,
        series,
        series[-52:],
    ]
    clean = [
        arithmetic.replace("7", "9"),
        title_case.replace("Zembla", "Narva"),
        series[-48:],
    ]
    rows = [
        (doc_id, f"{generate_text(20, 1)}. {text} {generate_text(20, 2)}")
        for doc_id, text in enumerate(contaminated + clean)
    ]
    benchmark_df = make_table(
        "benchmark", enumerate([arithmetic, title_case, series]), either_spark
    )
    matches_df = find_contamination(
        make_table("documents", rows, either_spark), benchmark_df
    )
    assert collect_multiset(
        matches_df,
        "doc_id",
        "item_id",
        "matched_tokens",
        "changed_slots",
        "first_token",
    ) == to_multiset(
        (*match, 0, 20)
        for match in [
            (0, 0, 9),
            (1, 1, 11),
            (2, 1, 11),
            (3, 1, 11),
            (4, 2, 34),
            (5, 2, 13),
        ]
    )


def test_matches_equal_brute_force_ngram_comparison(make_table):
    rng = random.Random(5)
    items = [
        generate_text(length, length).split() for length in (3, 5, 7, 8, 12, 13, 30, 60)
    ]

    def random_excerpt():
        words = rng.choice(items)
        start = rng.choice([0, rng.randrange(len(words))])
        return [*words[start : start + rng.randint(4, 20)], "gap"]

    docs = [sum((random_excerpt() for _ in range(3)), []) for _ in range(150)]
    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            ngram_size = min(len(item), 8)
            doc_ngrams = [doc[i : i + ngram_size] for i in range(len(doc))]
            match_starts = [
                i
                for i in range(len(item) - ngram_size + 1)
                if item[i : i + ngram_size] in doc_ngrams
            ]
            matched_tokens = len(
                {i + offset for i in match_starts for offset in range(ngram_size)}
            )
            if len(item) >= 5 and matched_tokens >= min(len(item), 13):
                expected.append((doc_id, item_id, matched_tokens))
    matches_df = find_contamination(
        make_table("documents", enumerate(map(" ".join, docs))),
        make_table("benchmark", enumerate(map(" ".join, items))),
    )
    assert len(expected) > 50 and collect_multiset(
        matches_df, "doc_id", "item_id", "matched_tokens"
    ) == to_multiset(expected)


def test_handles_edge_case_rows_in_documents_and_benchmark(make_table):
    clean = [
        (1, None),
        (2, ""),
        (3, "9 8 7 6 5 4 3 2 1 " * 9),
        (4, "x"),
        (4, "x"),
        (None, "1," * 50_000),
    ]
    contaminated = [
        (None, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (5, generate_text(1000, 1) * 300 + ". " + BENCHMARK_ITEM),
    ]
    contaminated.append((3, "1 2 3 4 5 6 7 8 9 " * 9))
    docs_df = with_conflicting_columns(make_table("documents", clean + contaminated))
    items = [
        (1, None),
        (2, ""),
        (3, "1 2 3 4 5 6 7 8 9"),
        (8, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (None, "x " * 9),
    ]
    benchmark_df = with_conflicting_columns(make_table("benchmark", items))
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and collect_multiset(
        clean_df, "doc_id", "text"
    ) == to_multiset(clean)
    assert collect_multiset(
        flag_contaminated(docs_df, benchmark_df), "n_items", "item_id"
    ) == to_multiset([(0, None)] * 6 + [(2, 7)] * 3 + [(1, 3)])
