"""Test data and helpers for the corpus tests. All words and texts are synthetic."""

import os
import random
import re
from itertools import combinations

from pyspark.sql.functions import lit

from farflung.plans import checkpoints
from tests.support import create_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "row node doc size group rank bucket label words line_no count length shard term".split()


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_words(n, seed):
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiouäé"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(n_words, seed):
    return " ".join(generate_words(n_words, seed))


def replace_words(text, *positions):
    """Replace the words at the given positions with generated words."""
    words = text.split(" ")
    for pos in positions:
        words[pos] = generate_words(1, f"{positions}{pos}")[0] + "x"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering null, empty, very long and duplicate texts, a null ID and a duplicate row."""
    duplicate_text = generate_text(30, "twin")
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t\n"),
        (-4, "?!"),
        (-5, generate_text(60_000, "long")),
        (-6, "İ ẞ \U0001f539 é \x00 it's 10,5 a~b ~"),
        (None, generate_text(20, "nameless")),
        (2**63 - 1, duplicate_text),
        (-7, duplicate_text),
        (-7, duplicate_text),
    ]


def create_documents_df(spark, rows, partitions=3):
    docs = create_df(spark, rows, "doc_id long, text string", partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def split_ascii_words(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for a, b in combinations(labels, 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels.update(
                {node: low for node, label in labels.items() if label == high}
            )
    return labels


def disable_checkpoint_cleanup(monkeypatch):
    """Retain intermediate checkpoints so a test can count their rows afterwards."""
    monkeypatch.setattr(checkpoints, "_checkpoint_folders", lambda df: ())
