import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, rest string, `at` string"


def made_up_texts(n: int = 120, seed: int = 5) -> list[str | None]:
    """Invented texts: prose, copies, near copies, shared lines, and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéöñ", k=rng.randint(2, 9))) for _ in range(300)]
    line = lambda k: " ".join(rng.choices(vocabulary, k=k)).capitalize()
    common = [line(12) for _ in range(4)]
    texts: list[str | None] = []
    for k in range(n):
        lines = [line(rng.randint(1, 25)) for _ in range(rng.randint(1, 8))]
        lines += [(" " * rng.randint(0, 2)) + rng.choice(common).upper() for _ in range(rng.randint(0, 2))]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    texts[10:14] = [texts[9]] * 4
    for k in range(20, 26):
        texts[k] = texts[19] + f" {k}"
    odd = [None, None, "", "", " \t\n\x0b ", "\n\n", "one", "Two words", "É ê ß 漢字 𝒳", "a\x00b|c&d #$", "same " * 4000]
    return texts + odd


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns whose names the operators also use, over several partitions."""
    rows = [(i, t, None, [None, "b", "a", "é", "b"][i % 5], None if t is None else len(t), f"r{i}", f"a{i}")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
