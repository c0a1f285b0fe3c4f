"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from functools import cache

from balcao.functions.expressions import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash row rest lines numbers number line word words size node cell bucket digest signature ids start length "
    "pool host group draw vector list bound pos col"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n",
    "x",
    "123 456",
    "é́ ß İ 😀 漢字",
    "a\x00b\x1c\x85 c",
    "z" * 70_000,
]


@cache
def vocabulary(letters="abcdefghij", size=3000):
    rng = random.Random(letters)
    return ["".join(rng.choices(letters, k=rng.randint(2, 10))) for _ in range(size)]


def generate_text(rng, num_words, letters="abcdefghij"):
    words = (
        ["the", "a", "is", "of", *vocabulary(letters)]
        if "a" in letters
        else vocabulary(letters)
    )
    return " ".join(
        words[int(len(words) ** rng.random()) - 1] for _ in range(num_words)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.sample(
            vocabulary(), rng.randrange(1, 3)
        )
    return " ".join(words)


def generate_texts_with_duplicates(rng, num_originals, lengths, max_edits):
    """Generate texts with exact duplicates, near-duplicates of varying similarity, and transitive duplicates."""
    texts = [generate_text(rng, rng.choice(lengths)) for _ in range(num_originals)]
    for _ in range(3 * num_originals):
        texts.append(
            apply_random_edits(
                rng,
                rng.choice([texts[0], rng.choice(texts)]),
                rng.randrange(max_edits + 1),
            )
        )
    rng.shuffle(texts)
    return texts


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (id, text) rows, adding null columns to test for name collisions."""
    df = create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.selectExpr(
        "*", *(f"NULL::string AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 0


def brute_force_components(ids, sets, threshold):
    """Find connected components by brute force, yielding (id, smallest id in the component, degree) for each row."""
    adjacency = [
        [
            j
            for j, right in enumerate(sets)
            if i != j and jaccard(left, right) >= threshold
        ]
        for i, left in enumerate(sets)
    ]
    for node, doc_id in enumerate(ids):
        visited, frontier = {node}, {node}
        while frontier := {j for i in frontier for j in adjacency[i]} - visited:
            visited |= frontier
        yield doc_id, min(
            (ids[i] for i in visited if ids[i] is not None), default=None
        ), len(adjacency[node])
