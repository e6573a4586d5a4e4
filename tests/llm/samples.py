"""Synthetic test data and reference implementations for the corpus operators."""

import random
import re
import string

import duckdb
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi su ta ne ri po".split(),
    "bb": "sch en ung ver ei ch ta ge".split(),
    "cc": "é ou eau que ri la tion ç".split(),
}


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text, num_replacements, seed):
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 60_000)

# Covers nulls in every column, blank and very long texts, duplicate texts, a duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 40), "aa", "web", 1),
    (1, generate_text(1, 40), "aa", "web", 1),
    (2, generate_text(1, 40), None, None, None),
    (3, None, "aa", "web", 0),
    (4, "", "bb", "books", 0),
    (5, " \t\n", "bb", None, 3),
    (6, LONG_TEXT, "aa", "books", -1),
    (7, generate_text(2, 50, "bb"), "bb", "web", 0),
    (7, generate_text(3, 50, "bb"), "bb", "web", 0),
    (None, generate_text(4, 30, "cc") + " \x00 \U0001f600", "cc", "web", None),
    (None, None, None, None, None),
]

# Column names that collide with the operators' temporary columns or require quoting.
CLASHING_NAMES = "row range order tie start count identity place piece block size weight digest repeat a.b`c".split()


def with_clashing_columns(df, *extra_names):
    """Add a column for each of ``CLASHING_NAMES`` and ``extra_names``, with the column name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CLASHING_NAMES, *extra_names]}
    )


def keeps_clashing_columns(rows):
    return all(row[name] == name for row in rows for name in CLASHING_NAMES)


def words_of(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def shingles_of(text):
    words = words_of(text)
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def jaccard(left, right):
    return len(left & right) / max(len(left | right), 1)


def min_connected_nodes(nodes, edges):
    """Map each node to the smallest node in its connected component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def connect_duckdb(input_dir):
    """Open an in-process DuckDB connection with the directory's documents registered as a view."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{input_dir}/documents.parquet'"
    )
    return connection


def has_no_python_operators(plan):
    return not re.search("Python|Pandas|Arrow", plan)
