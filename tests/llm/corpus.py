"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
# Output and intermediate column names used by the operators, plus a name containing a dot.
CONFLICTING_COLUMNS = """row document fingerprint text_sha256 keep_id kept score lang_pred held_out label key
    size start length offset place lane slot position rank shard spans failures n_words n_tokens
    n_bytes count tiles keeper quality a.b""".split()
SYLLABLES = {
    "en": "the and ing th er wh ly ou".split(),
    "nl": "de het ij oe sch aa en ui".split(),
    "es": "el que ción ll ue os ñ ado".split(),
    "pt": "o que ção lh ão os nh ado".split(),
}


def generate_text(seed, words=80, lang="en"):
    """Generate sentences from random syllables of the given language."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in random_words) + "."


def odd_documents():
    """Return rows with nulls in each column, empty and very long texts, and duplicate texts, rows and IDs."""
    languages = list(SYLLABLES)
    base_rows = [
        (n, generate_text(n, lang=languages[n % 4]), languages[n % 4], "ab"[n % 2])
        for n in range(24)
    ]
    return [
        *base_rows,
        base_rows[0],
        base_rows[0],
        (1, generate_text(100), "en", "a"),
        (None, generate_text(101), "en", "a"),
        (None, base_rows[2][1], "es", "b"),
        (30, None, "en", "a"),
        (31, "", None, None),
        (32, " \n\t ", "en", None),
        (33, "12 34 !!", "en", "b"),
        (34, generate_text(102), None, None),
        (35, generate_text(103, words=180_000), "en", "a"),
        (36, "x" * 60_000, None, "b"),
        (-(2**63), "😀 <|endoftext|> \x00 é", None, ""),
        (2**63 - 1, base_rows[3][1], "pt", "a"),
        (None, None, None, None),
    ]


def write_corpus(output_dir, rows):
    """Write documents and derived pages and labels as Parquet, each with conflicting extra columns."""
    pages = [
        (doc_id, source, text and f"<p>{text}</p>") for doc_id, text, _, source in rows
    ]
    labels = [(row[0], (None, 0, 1, 1)[index % 4]) for index, row in enumerate(rows)]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, rows),
        "pages": (PAGES_SCHEMA, pages),
        "labels": (LABELS_SCHEMA, labels),
    }
    for name, (schema, table_rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in table_rows], schema
        )
        for column in CONFLICTING_COLUMNS:
            if column not in schema.names:
                table = table.append_column(
                    column, pa.array(["extra"] * len(table_rows), pa.string())
                )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
