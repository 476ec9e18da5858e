"""Helpers for building small test corpora. All text in this directory is synthetic."""

import re
import string

import numpy as np

from earshot.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id count node row size digest spans score label length offset rank seed cell".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWERCASE_TABLE))


def create_test_df(spark, records, schema=DOCUMENTS_SCHEMA):
    """Create a three-partition DataFrame with extra columns that test for name collisions."""
    df = create_small_dataframe(spark, list(records), schema).repartition(3)
    extra_columns = [
        f"'x' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def collect_by_id(df, column=None):
    return {row[0]: row if column is None else row[column] for row in df.collect()}


def reference_components(ids, edges):
    """Map each ID to the minimum ID in its connected component, using label propagation."""
    labels = {node: node for node in ids}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


class RandomTextGenerator:
    """Generates random words from a vocabulary large enough to avoid accidental n-gram matches."""

    def __init__(self, seed=0):
        self.random = np.random.default_rng(seed)

    def words(self, n, vocabulary=10**6):
        return [f"w{word_id}" for word_id in self.random.integers(vocabulary, size=n)]

    def edited(self, words, n_edits):
        """Return a copy of ``words`` with random substitutions, deletions and insertions."""
        words = list(words)
        for _ in range(n_edits):
            pos = self.random.integers(max(1, len(words)))
            edit_type = self.random.integers(3)
            words[pos : pos + (edit_type < 2)] = self.words(int(edit_type > 0))
        return words


def join_word_lists(word_lists):
    return [" ".join(words) for words in word_lists]
