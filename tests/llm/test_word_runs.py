"""Sets of word runs against a plain version, over texts hashed together."""

from trackprep.llm.word_runs import shingle_sets


def test_sets_follow_the_words_of_each_text():
    texts = [None, "", " \n", "a", "One two\tthree  four five six", "ONE two three four five six\n", "é b c", "a " * 40, "a"]
    sets = [set(found.tolist()) for found in shingle_sets(texts)]
    plain = []
    for text in texts:
        words = (text or "").encode().lower().split()
        plain.append({tuple(words[at : at + 5]) for at in range(max(len(words) - 4, 1))} if words else set())
    assert [len(found) for found in sets] == [len(found) for found in plain]
    assert all((a == b) == (p == q) for a, p in zip(sets, plain, strict=True) for b, q in zip(sets, plain, strict=True))


def test_no_texts():
    assert shingle_sets([]) == []
