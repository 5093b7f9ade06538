"""Small test corpora with edge-case rows. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tests.helpers import frame

_SYLLABLES = "an be co di el fu ga hi jo ku lä mé ni op ra su ti vo".split()
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "row_no",
    "key",
    "id",
    "count",
    "size",
    "length",
    "bucket",
    "digest",
    "start",
    "a.b",
]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [12, 1, 1, 0.4])[0]
        for word in words
    ).strip()


def replace_word(text, index, replacement="other"):
    words = text.split(" ")
    return " ".join([*words[:index], replacement, *words[index + 1 :]])


def make_edge_case_rows():
    """Build rows covering nulls, blanks, a very long text, exact and near duplicates, and repeated rows and ids."""
    first_text = generate_text(1, 400)
    second_text = generate_text(2, 300)
    passage = generate_text(3, 40)
    texts = [
        first_text,
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "Ä two\x0bthree\N{NO-BREAK SPACE}four \N{SNOWMAN}\0",
        first_text,
        replace_word(first_text, 200),
        first_text.upper(),
        f"{second_text} {passage}",
        f"{generate_text(4, 30)}\n{passage}  {generate_text(5, 30)}",
        generate_text(6, 220_000),
        "x" * 5000,
        "again " * 500,
    ]
    duplicate_id_rows = [
        (40, second_text),
        (40, second_text),
        (41, generate_text(7, 50)),
        (41, generate_text(8, 50)),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, generate_text(9, 60)),
        (None, first_text),
        (-(2**62), "low"),
        (2**62, "high"),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows and add the ``CONFLICTING_COLUMNS``."""
    df = frame(spark, "doc_id long, text string", rows).repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
