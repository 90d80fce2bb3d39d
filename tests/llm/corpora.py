"""Small synthetic corpora and helpers for the tests."""

import random
import re
import string
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "row identity words lines kept place repeat key serial position text_sha256 keep_id group_size is_first "
    "judgement spans gaps pieces hit_words label score tag part node with.dot"
).split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sha vé or ing the".split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a line of random synthetic words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edge_case_rows() -> list[Row]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and ids, and unusual characters."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 30)
    null_id_text = random_text(rng, 30)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, duplicate_text),
        (9003, duplicate_text),
        (9003, random_text(rng, 30)),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
        (
            -5,
            "  ÉCOLE École ΟΔΟΣ\N{NO-BREAK SPACE}No\N{EM SPACE}Break \U0001f600\x00\x1c\x85 \N{KELVIN SIGN} ",
        ),
        (2**62, "x"),
        (9004, "\n".join(random_text(rng, 100) for _ in range(400))),
        (9005, "z" * 70_000),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Row], id_col: str = "doc_id"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that operators must ignore and preserve."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = (F.lit(name).alias(name) for name in CLASHING_NAMES)
    return spark.createDataFrame(table).repartition(3).select("*", *extra_cols)


def make_labels_df(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Build a DataFrame with `doc_id` and `label` columns."""
    return spark.createDataFrame(list(labels), "doc_id BIGINT, label INT")


def collect_ids_and_texts(docs: DataFrame) -> list[Row]:
    """Collect `(doc_id, text)` pairs, asserting that the extra columns added by `documents` are intact."""
    rows = docs.collect()
    assert docs.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert all(list(row[2:]) == CLASHING_NAMES for row in rows)
    return [row[:2] for row in rows]


def tokenize_words(
    text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(word_pattern, (text or "").translate(_ASCII_LOWER))


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders ids ascending with nulls last."""
    return doc_id is None, doc_id or 0


def brute_force_components(
    items: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, set]:
    """Map each item to its connected component by checking all pairs."""
    components = {item: {item} for item in items}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
