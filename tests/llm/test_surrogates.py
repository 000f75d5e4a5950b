import re

from campusflow.llm import surrogates

KEY = b"made up for the test"
# Invented personal data.
TEXTS = ["Write to Ann.Lee@mail.test or ann.lee@MAIL.test, call +1 (377) 555-0271.", "Mr. Ivan Petrov and Ms Petrov met Dr Roe.",
         "Card 4111 1111 1111 1111 from 97.51.17.173, version 1.2.3", "Госпожа Анна Петрова и Господин Петров", "Again ann.lee@mail.test.",
         None, "", "no data 2024-01-01, 12345"]


def test_replacements_keep_type_and_coreference(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, rest string")
    done = surrogates.replace_personal_data(docs.repartition(3), KEY).collect()
    new = {r.doc_id: r.text for r in done}
    mails = re.findall(r"\S+@[\w.]+\w", " ".join([new[0], new[4]]))
    assert len(mails) == 3 and len(set(mails)) == 1 and "ann" not in mails[0]
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.$", new[0]) and "555-0271" not in new[0]
    title, given, family, other = re.match(r"(Mr)\. (\w+n) (\w+) and Ms (\w+) met Dr \w+\.$", new[1]).groups()
    assert family == other and "Petrov" not in new[1]
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", new[2])[0].replace(" ", "")
    assert card[0] == "4" and card != "4111111111111111" and surrogates.luhn(card[:-1]) == int(card[-1])
    assert re.search(r"from 10\.\d+\.\d+\.\d+, version 1\.2\.3$", new[2])
    assert re.match(r"Госпожа [А-Я][а-я]+на [А-Я][а-я]+ и Господин [А-Я][а-я]+$", new[3])
    assert [new[i] for i in (5, 6, 7)] == TEXTS[5:]
    assert [r.n_replaced for r in sorted(done)] == [3, 4, 2, 3, 1, 0, 0, 0]


def test_numbers_without_separators(spark):
    """Invented numbers: the country stays, the rest is drawn anew, and the search for distinct ones ends."""
    phones = ["+15551234567", "+4915551234567", "+35315551234", "+999123456"]
    new = [surrogates.surrogate(KEY, "phone", p) for p in phones]
    assert all(a != b and len(a) == len(b) for a, b in zip(phones, new))
    assert [n[:k] for n, k in zip(new, (2, 3, 4))] == ["+1", "+49", "+353"]
    assert surrogates.distinct_surrogates(spark.createDataFrame([("phone", p) for p in phones], "kind string, value string"),
                                          KEY).count() == 0


def test_every_mention_of_a_name():
    """Invented people, named in full, in part, and without a title."""
    found = lambda text: [(text[a:b], kind) for a, b, kind, _ in surrogates.entities(text)]
    roe, ada = ("Roe", "family-"), ("Ada", "given-f")
    assert found("Roe wrote. Ms Ada Roe called. Later Roe agreed, Roe's friend Ada too; Roebuck not.") == [roe, ada, roe, roe, roe, ada]
    assert found("Ms Ada Mary Roe") == [ada, ("Mary", "given-f"), roe]
    assert found("Mr O'Brien's car. O’Brien left") == [("O'Brien", "family-"), ("O’Brien", "family-")]
    assert found("Ms Ada Roe-Lund, then Lund") == [ada, roe, ("Lund", "family-"), ("Lund", "family-")]
    assert found("Herr Dr. J. Roe and Mr Jan van der Berg I am") == [("J", "initial"), roe, ("Jan", "given-m"), ("Berg", "family-")]
    assert found("Ms Roe, roe@a.test") == [roe, ("roe@a.test", "email")]


def test_many_entities_stay_distinct(spark):
    """More addresses than short local parts have room for, and surrogates that would hit existing numbers."""
    phones = [f"(555) 5{k % 100:02d}-{k:04d}" for k in range(3000)]
    phones += [surrogates.surrogate(KEY, "phone", p) for p in phones[:20]]
    names = [f"{k}@a.test" for k in range(100)]
    values = [("phone", p) for p in phones] + [("email", n) for n in names]
    again = surrogates.distinct_surrogates(spark.createDataFrame(values, "kind string, value string"), KEY)
    turn = {(r.kind, r.value): r.attempt for r in again.collect()}
    new = [surrogates.surrogate(KEY, *v, turn.get(v, 0)) for v in values]
    assert len(turn) >= 20 and len(set(new)) == len(values) and not set(new) & {v for _, v in values}


def test_very_long_words_and_plain_numbers():
    """Words of a million characters, and numbers with and without the form of a phone; all made up."""
    found = lambda text: [(text[a:b], kind) for a, b, kind, _ in surrogates.entities(text)]
    assert found("0af3" * 250_000) == [] and found("a." * 500_000) == []
    assert found("x" * 1_000_000 + "@a.test")[0][1] == "email"
    assert found("call 555-123-4567 or 0171 5551234.") == [("555-123-4567", "phone"), ("0171 5551234", "phone")]
    assert found("at 1700000000000, 2024-01-01, 12-345-6789, 555-123.4567") == []


def test_texts_without_entities_are_neither_searched_nor_joined(spark):
    """Invented personal data of every form, each alone in its text."""
    private = ["x@a.test", "4111-1111 1111 1111", "4111111111111", "+1 377 555 0271", "+999123456", "(377)555-0271", "377.555.0271",
               "0171 5551234", "089/123456", "97.51.17.173", "٩٧.٥١.١٧.١٧٣".translate({0x0667: "1"}), "0१७१ ५५५१२३४", "(Dr. J. Roe)",
               "Señora O’Brien", "é Miss van der Berg", "Госпожа Анна Петрова", *(f"{t} Roe" for t in surrogates.TITLES)]
    plain = [None, "", "Dr", "2024-01-01, version 1.2.3 of 12345", "Mrs. and others", "XDr Roe", "a.b.c"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(private + plain)], "doc_id bigint, text string")
    likely = [r[0] for r in docs.orderBy("doc_id").select(surrogates.may_have_entities(docs.text)).collect()]
    assert not [t for t, seen in zip(private + plain, likely) if surrogates.entities(t or "") and not seen]
    assert not any(likely[i + len(private)] for i in (0, 1, 2, 3, 5, 6))
    done = surrogates.replace_personal_data(docs, KEY)
    assert {r.doc_id: r.text for r in done.where("n_replaced = 0").collect()}.items() >= {len(private) + i: t for i, t in enumerate(plain)}.items()
    parts = done._jdf.queryExecution().optimizedPlan().children()
    assert sorted("Join" in parts.apply(i).toString() for i in range(parts.size())) == [False, True]


def test_addresses_do_not_run_out():
    tries = [surrogates.surrogate(KEY, "address", "97.51.17.173", k) for k in range(40)]
    assert len(set(tries)) == 40 and tries[0].startswith("10.") and len({t.split(".")[0] for t in tries[16:]}) > 10


def test_odd_tables(docs, no_docs):
    assert surrogates.replace_personal_data(no_docs, KEY).count() == 0
    done = surrogates.replace_personal_data(docs.union(docs), KEY)
    assert done.count() == 2 * docs.count() and done.where("n_replaced > 0").count() == 0
