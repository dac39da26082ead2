"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "A",
    "one two three",
    "  leading and   trailing  ",
    "Ünïcödé ÄÖÜ äöü İ ß 日本語のテキスト 🙂🙂 \U0010ffff e\u0301",
    "nul\x00byte and\x0bvertical\x0cfeed\xa0no-break\u2003em\x85next",
    "it's <|endoftext|> they'll<|endoftext|><s> </s>",
    "x" * 3000,
    "word " * 20_000,
]
# Extra input columns whose names collide with columns the operators use.
CONFLICTING_COLUMNS = (
    "score digest fingerprint row label text_key _salt tokens spans".split()
)

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ve", "da", "é", "un"]


def generate_text(seed, n_words=120):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 2])[0])
    return "".join(words).strip().capitalize()


def lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def documents(spark, texts, ids=None, **columns):
    n = len(texts)
    table = {
        "doc_id": pa.array(range(n) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(columns.pop("lang", [None] * n), pa.string()),
        "source": pa.array(columns.pop("source", [None] * n), pa.string()),
        **{name: pa.array(["extra"] * n, pa.string()) for name in CONFLICTING_COLUMNS},
    }
    return spark.createDataFrame(pa.table(table | columns)).coalesce(3)


def awkward(spark):
    """Return an edge-case DataFrame and its ``(doc_id, text)`` pairs.

    Contains ``EDGE_CASE_TEXTS``, then a duplicate row, an ID with two texts, and null IDs.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "first of id",
        "second of id",
        "no id",
        None,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 100, 100, 101, 101, None, None]
    return documents(spark, texts, ids), list(zip(ids, texts))


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int").coalesce(1)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
