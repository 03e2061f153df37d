"""What the corpus jobs compare and store at once stays small.  The texts are made up for the tests."""

import random

import numpy as np

from trackprep.llm import repeated_text


def test_repeats_are_found_in_turns_with_a_share_each(spark, out_dir):
    chance = random.Random(5)
    passages = ["".join(chance.choices("abcdefgh ", k=300)) for _ in range(20)]
    docs = spark.createDataFrame([(n, f"{n} {passages[n % 20]}") for n in range(40)], "doc_id long, text string")
    rows = {row["doc_id"]: row for row in repeated_text.remove_repeats(docs, out_dir).collect()}
    assert all((rows[n]["n_removed"] >= 300) == (n >= 20) for n in rows)
    found = [spark.read.parquet(f"{out_dir}/repeats-{turn}").count() for turn in range(repeated_text.TURNS)]
    assert len(found) > 1 and max(found) < 0.8 * sum(found)


def test_shared_keys_take_four_bytes_each(spark):
    text = "".join(random.Random(7).choices("abcdefgh ", k=3000)).encode()
    keys = set(repeated_text.string_keys(np.frombuffer(text, np.uint8)).tolist())
    docs = spark.createDataFrame([(1, text.decode()), (2, text.decode()), (3, "x" * 99)], "doc_id long, text string")
    found = {1: 0, 2: 0}
    for row in repeated_text.shared_keys(docs).collect():
        found[row["doc_id"]] += len(row["keys"])
    assert found == {1: 4 * len(keys), 2: 4 * len(keys)}


def test_repeats_of_odd_rows(spark, out_dir):
    text = "".join(random.Random(6).choices("abcdefgh ", k=200))
    rows = [(1, text), (2, text), (3, None), (4, ""), (5, "short"), (None, text), (6, "b" + text), (6, "a"), (-7, text)]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), out_dir).collect()
    removed = {row["doc_id"]: (row["n_bytes"], row["n_removed"], row["n_spans"]) for row in found}
    assert len(found) == 7 and removed == {
        -7: (200, 0, 0), 1: (200, 200, 1), 2: (200, 200, 1), 3: (0, 0, 0), 4: (0, 0, 0), 5: (5, 0, 0), 6: (1, 0, 0)
    }
