"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "root",
    "score",
    "n_words",
    "spans",
    "epoch",
    "domain",
    "features",
    "label",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "É é É é",
    "a\u00a0b\u2003c \x00 \x1c",
    "😀 中文 😀 中文",
    "\n\nA\n\na\n",
]


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def make_random_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_overlapping_texts(seed, n_texts, vocab_size, max_words):
    """Generate texts that include exact duplicates, near-duplicates, truncations, concatenations and repetition."""
    rng = random.Random(seed)
    vocab = [
        rng.choice(["w", "W", "é", "averylongbeginning"]) + str(i)
        for i in range(vocab_size)
    ]
    texts = []
    for _ in range(n_texts):
        operation = (
            rng.choice(
                ["new", "new", "copy", "edit", "edit", "edit", "cut", "join", "loop"]
            )
            if texts
            else "new"
        )
        words = (
            rng.choices(vocab, k=rng.randint(1, max_words))
            if operation == "new"
            else list(rng.choice(texts))
        )
        if operation == "edit":
            words[rng.randrange(len(words))] = rng.choice(vocab)
        elif operation == "cut":
            words = words[rng.randrange(1 + len(words) // 3) :]
        elif operation == "join":
            words += rng.choice(texts)[: rng.randint(1, max_words // 3)]
        elif operation == "loop":
            words = words[: rng.randint(1, 6)] * rng.randint(2, 15)
        texts.append(words)
    return [
        "".join(word + rng.choice([" "] * 9 + ["\n", " \t", "\r\n"]) for word in words)
        for words in texts
    ]


def make_documents_table(texts, ids=None, langs=None, sources=None):
    n = len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    columns = [
        list(ids or range(n)),
        texts,
        langs or ["en"] * n,
        sources or ["web"] * n,
        lengths,
    ]
    return pa.table(columns, schema=DOCUMENT_SCHEMA)


def make_documents_df(spark, texts, **columns):
    """Create a multi-partition documents DataFrame with extra columns that test for name collisions."""
    table = make_documents_table(texts, **columns)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(texts), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def write_tables(folder, **tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder, table="documents"):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def collect_multiset(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())
