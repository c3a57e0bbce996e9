"""Text operators against brute-force versions and round trips, with odd rows among plain ones."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from farebox.llm import (
    byte_pairs,
    chat_format,
    decontamination,
    language,
    personal_data,
    quality,
    sharding,
    similarity_join,
    url_filter,
    web_archive,
)

DOCS = "doc_id long, text string, kept string, _text_hash int, n_words int"
# Made up for the tests: texts without words, repeated rows, null ids and columns with names the operators use.
ODD = [(1, None), (2, ""), (3, " \t\n"), (None, "one two"), (4, "one two"), (4, "one two"), (5, "x" * 50_000)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "k", 1, 2) for i, t in rows], DOCS)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(("the", "and", "river", "stone", "light", "walks", "under", "of", "old", "green", "house")) + rng.choice(("", "s", "er")) for _ in range(n))


def test_quality_measures_match_brute_force(spark):
    # The hashes of two windows of the second text agree in their first 36 bits.
    texts = [prose(1, 80), "w659633 of it x w937464 of it y w659633 of it", "a b c a b c d", "a a a a", "l one\nl one\n\n\nl two", "#a $b |", *[t for _, t in ODD]]
    docs = table(spark, enumerate(texts))
    found = docs.select("doc_id", quality.measures(docs["text"]).alias("m")).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        m = row["m"]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert m["lines"]["repeated"] == len(lines) - len(set(lines))
        assert m["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")


def test_texts_in_other_scripts_are_not_held_against_the_stop_words(spark):
    rng = random.Random(3)
    russian = " ".join(rng.choice(("река", "камень", "свет", "идёт", "под", "старый", "дом", "и", "в", "зелёный", "быстро")) + rng.choice(("", "а")) for _ in range(120))
    listed = " ".join(f"keyword{rng.randrange(10**6)}" for _ in range(120))
    assert [r["doc_id"] for r in quality.keep_good_documents(table(spark, [(1, russian), (2, listed)])).collect()] == [1]


def test_quality_filter_keeps_columns_and_drops_short_texts(spark):
    docs = table(spark, [*ODD, (9, prose(2, 120))])
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert [row["doc_id"] for row in kept.collect()] == [9]
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_a_new_shard_only_takes_rows_and_a_lighter_one_only_gives(spark):
    keys = spark.range(3000).withColumnRenamed("id", "key")
    tree = sharding.regular_tree(10)
    lighter = [sharding.Shard(s.number, s.region, s.rack, 0.5 if s.number == 3 else 1.0) for s in tree]
    rows = keys.select(*[
        sharding.place(F.col("key"), t)["shard"].alias(name)
        for name, t in (("old", tree), ("grown", sharding.regular_tree(11)), ("light", lighter))]).collect()
    assert {r["grown"] for r in rows if r["old"] != r["grown"]} == {10}
    assert {r["old"] for r in rows if r["old"] != r["light"]} == {3}
    counts = collections.Counter(r["old"] for r in rows)
    assert len(counts) == 10 and max(counts.values()) < 1.4 * min(counts.values())


def test_slots_have_no_gaps_even_with_one_hot_key(spark):
    docs = spark.createDataFrame([(None if i % 3 else i,) for i in range(600)], "key long")
    rows = sharding.number_slots(docs.select(sharding.place(F.col("key"), sharding.regular_tree(5))["shard"].alias("shard"))).collect()
    by_shard = collections.defaultdict(list)
    for row in rows:
        by_shard[row["shard"]].append(row["slot"])
    assert len(rows) == 600 and all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


# The plain patterns, as Python reads them, with made-up data.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".") if p.isdigit()),
                     "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            found += [(kind, m.start(), m.end())] * valid
    return found


def test_pattern_spans_match_plain_patterns(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("a1.@+- (5)_é😀2") for _ in range(60)) for _ in range(300)]
    texts += ["a@b.com_x@c.de 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 +1 (415) 555-2671", "007.8.9.0255", "1" * 4_000, "a" * 20_000 + "@b.c"]
    docs = table(spark, enumerate(texts))
    for row in docs.select("text", personal_data.pattern_spans(docs["text"]).alias("s")).collect():
        assert [tuple(s) for s in row["s"]] == plain_spans(row["text"]), row["text"][:80]


def test_redaction_learns_credentials_and_keeps_prose(spark):
    # Made-up credentials and addresses.
    rng = random.Random(5)
    code = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    rows = [(i, f"the password={code()} of x{i}@mail.example and extraordinarilylongwords here") for i in range(60)]
    rows += [(100 + i, f"under an extraordinarilylongword {prose(i, 20)}") for i in range(60)]
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact_documents(table(spark, rows)).collect()}
    assert hidden[3] == "the password=[CREDENTIAL] of [EMAIL] and extraordinarilylongwords here"
    assert all(hidden[i] == text for i, text in rows if i >= 100)
    odd = personal_data.redact_documents(table(spark, ODD)).collect()
    assert sorted((r["text"] or "-") for r in odd) == sorted((t or "-") for _, t in ODD)


def test_redaction_hides_passwords_of_any_length_and_symbols(spark):
    # Made-up credentials.
    rng = random.Random(9)
    rows = [(i, f'the token = "{rng.getrandbits(160):040x}" of extraordinarilylongwords here') for i in range(60)]
    said = {
        "use password=Tr0ub4dor&3, then go": "use password=[CREDENTIAL], then go",
        '{"db_passwd": "a \\"b7 c", "user": "x"}': '{"db_passwd": "[CREDENTIAL]", "user": "x"}',
        "databaseAdminPwd: don't4get\nnext": "databaseAdminPwd: [CREDENTIAL]\nnext",
        'password="" and author: Anna9 and the password is old': 'password="" and author: Anna9 and the password is old',
    }
    docs = table(spark, rows + [(100 + i, text) for i, text in enumerate(said)])
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact_documents(docs).collect()}
    assert [hidden[100 + i] for i in range(len(said))] == list(said.values())
    assert hidden[3] == 'the token = "[CREDENTIAL]" of extraordinarilylongwords here'


def test_redaction_leaves_code_and_prose_and_hides_long_secrets(spark):
    # Made-up credentials, program code and prose.
    rng = random.Random(10)
    rows = [(i, f'the token = "{rng.getrandbits(160):040x}" of extraordinarilylongwords here') for i in range(60)]
    escaped = "a9" + r"\n" * 5_000
    said = {
        "def login(user, password: str) -> None": None, "token = lexer.next_token()": None, "token = self.tokens[3]": None,
        "the secret: never give up": None, "secret_key = 'abcDEF12'": "secret_key = '[CREDENTIAL]'",
        f'secret="{escaped}" end': 'secret="[CREDENTIAL]" end'}
    docs = table(spark, rows + [(100 + i, text) for i, text in enumerate(said)])
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact_documents(docs).collect()}
    assert [hidden[100 + i] for i in range(len(said))] == [after or text for text, after in said.items()]


def test_texts_full_of_numbers_and_addresses_take_linear_time(spark):
    # Made-up numbers and addresses.
    numbers, addresses = " ".join(str(1000 + i) for i in range(200_000)), " ".join(f"u{i}@mail.example" for i in range(50_000))
    started = time.perf_counter()
    hidden = [r["text"] for r in personal_data.redact_documents(table(spark, [(1, numbers), (2, addresses)])).orderBy("doc_id").collect()]
    assert hidden == [numbers, " ".join(["[EMAIL]"] * 50_000)]
    assert time.perf_counter() - started < 60


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))


def test_merge_replay_equals_the_reference_tokenizer(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    letters = [chr(c) for c in (*range(0, 0x180), 0x2003, 0x3000, 0x4E00, 0x1F600, 0x301, 0xBD, 0x85, 0x1C)]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 50))) for _ in range(2000)] + ["a" * 3000, "", " \n x"]
    encoder = byte_pairs.Encoder(ranks, cached_words=500)
    for at in range(0, len(texts), 400):
        for text, ids in zip(texts[at : at + 400], encoder.encode(texts[at : at + 400])):
            assert ids.tolist() == library.encode_ordinary(text) and encoder.decode(ids) == text.encode()
    for row in byte_pairs.encode_texts(table(spark, ODD), ranks, keep=("doc_id", "text")).collect():
        ids = np.array(library.encode_ordinary(row["text"] or ""), "<u4")
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()


def test_leaks_are_found_exactly_and_with_other_values(spark):
    question = "A train leaves Paris at 9 and travels 120 km in 2 hours how fast was it going then"
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "too short"), (7, question)], "item_id long, text string")
    docs = table(spark, [
        (10, f"so {question} right"), (11, question.replace("Paris", "Rome").replace("120", "90")),
        (12, question.replace("9 and travels 120", "120 and travels 120")), (13, prose(3, 90)), *ODD])
    found = {(r["doc_id"], r["item_id"], r["exact"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(10, 7, True), (11, 7, False), (12, 7, True)}
    kept = decontamination.drop_leaked_documents(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(ODD) + 1
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def leaks(spark, questions: list[str], texts: list[str]) -> set[tuple]:
    """Number of the text, number of the question and exactness of every leak."""
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = decontamination.find_leaks(table(spark, enumerate(texts)), benchmark).collect()
    return {(r["doc_id"], r["item_id"], r["exact"]) for r in found}


def test_a_copied_run_is_found_whatever_follows_it(spark):
    copied = "The old man walks by the river and under the green stone house today."
    assert leaks(spark, [f"{copied} The light is old"], [f"{copied} Rome is far away", f"{copied} Rome is old"]) == {(0, 0, True), (1, 0, True)}


def test_two_values_of_a_question_may_become_one(spark):
    asked = "if a child has {} apples and {} pears how many pieces of fruit are there"
    again = "if a child has {} apples and takes {} how are {} left"
    texts = [asked.format(5, 5), again.format(5, 5, 5), again.format(4, 5, 6)]
    assert leaks(spark, [asked.format(3, 4), again.format(3, 4, 3)], texts) == {(0, 0, False), (1, 1, False)}


def test_questions_without_a_useful_template_are_found_word_for_word(spark):
    questions = [
        "Which Famous River Flows Through The Old Town Of Vienna And Then Budapest", "Order Anna, Bert, Carla and Dora",
        "12 + 7 + 30 + 4 + 5 + 61 + 7 + 8 + 19 + 10 + 11 + 2 + 13 = ?", "What is osmosis?", "小明有三个苹果，吃了一个，还剩几个？", "水は何度で沸騰しますか", "น้ำเดือดที่กี่องศา", "?!"]
    texts = [f"so {q} right" if q.isascii() else f"他问{q}然后走了" for q in questions]
    others = ["Which Famous Tower Stands Over The Old Town Of Prague And Then Brno", "Order Emil, Fritz, Gerda and Hans",
              "1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 + 9 + 10 + 11 + 12 + 14", "What is gravity?", "小明有三本书，还剩几本？"]
    assert leaks(spark, questions, texts + others) == {(i, i, True) for i in range(7)}


def test_number_words_and_other_units_do_not_hide_a_question(spark):
    asked = "a rope of {} {} is cut into {} equal parts how long is each of them"
    assert leaks(spark, [asked.format(12, "feet", 3)], [asked.format("twelve", "yards", "four")]) == {(0, 0, False)}


def test_a_question_of_one_word_only_matches_a_text_of_that_word(spark):
    assert leaks(spark, ["Yes"], ["Yes.", "Yes, the river is old", "yes and no"]) == {(0, 0, True)}


def test_similarity_join_matches_brute_force(spark):
    rng, rows = random.Random(8), list(ODD)
    for group in range(12):
        base = prose(100 + group, 150).split()
        for _ in range(rng.choice((1, 2, 12))):
            words = list(base)
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(len(words))] = f"w{rng.random()}"
            rows.append((len(rows) + 100, " ".join(words)))
    sets = []
    for _, text in rows:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [[a is not b and len(a & b) >= 0.8 * len(a | b) > 0 for b in sets] for a in sets]
    docs = table(spark, rows)
    found = similarity_join.link_documents(docs, ("doc_id", "text")).collect()
    expected = collections.Counter((i, t, sum(links)) for (i, t), links in zip(rows, linked))
    assert collections.Counter((r["doc_id"], r["text"], r["n_links"]) for r in found) == expected
    part = list(range(len(rows)))
    for _ in rows:
        part = [min([part[i], *(part[j] for j in range(len(rows)) if linked[i][j])]) for i in range(len(rows))]
    kept = similarity_join.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(part))


def test_clusters_larger_than_a_block_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 8)
    base = prose(55, 120)
    rows = [(i, f"{base} end{i}") for i in range(40)]
    assert {r["n_links"] for r in similarity_join.link_documents(table(spark, rows)).collect()} == {39}


def test_archive_round_trip_and_revisits(spark, scratch):
    rows = [(5, "http://a/ b", "same"), (3, None, "same"), (3, None, "same"), (1, "u", None), (None, "u", "é" * 9000), (2, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = os.path.join(scratch, "archives")
    web_archive.write_archives(web_archive.mark_revisits(pages), path, web_archive.train_dictionary([prose(i, 200) for i in range(300)]), "2024-01-01T00:00:00Z")
    found = web_archive.read_archives(spark, path).collect()
    assert sorted((r["record_type"], r["payload_bytes"]) for r in found) == [
        ("response", 0), ("response", 4), ("response", 18000), ("revisit", 0), ("revisit", 4), ("revisit", 4)]
    first = next(r["record_id"] for r in found if r["record_type"] == "response" and r["payload_bytes"] == 4)
    assert first.startswith("urn:page:3:") and {r["refers_to"] for r in found if r["payload_bytes"] == 4} == {None, first}


def test_archives_are_whole_where_sessions_limit_files(spark, scratch):
    pages = spark.createDataFrame([(i, "u", prose(i, 60)) for i in range(40)], "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "10")
    try:
        web_archive.write_archives(web_archive.mark_revisits(pages), f"{scratch}/a", web_archive.train_dictionary([prose(i, 200) for i in range(300)]), "2024-01-01T00:00:00Z")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert web_archive.read_archives(spark, f"{scratch}/a").count() == 40


def test_records_without_http_keep_their_whole_block():
    block = b"software: x\r\n\r\nformat: WARC"
    for kind, content in (("warcinfo", "application/warc-fields"), ("resource", "text/plain")):
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <r>\r\nWARC-Date: d\r\nContent-Type: {content}\r\nContent-Length: {len(block)}"
        digest = f"\r\nWARC-Payload-Digest: sha1:{web_archive.payload_digest(hashlib.sha1(block).digest())}\r\n\r\n"
        assert web_archive.parse_record((head + digest).encode() + block + b"\r\n\r\n")["payload"] == block


def test_broken_records_are_reported():
    record = web_archive.make_record("r", "response", "u", None, b"payload", "2024-01-01T00:00:00Z")
    assert web_archive.parse_record(record)["payload"] == b"payload"
    # Deliberately damaged copies.
    for damaged in (record.replace(b"payload", b"pAyload"), record[:-1], record.replace(b"WARC-Date", b"X-Date"), b"nothing"):
        with pytest.raises(ValueError):
            web_archive.parse_record(damaged)


def test_chat_formatting_reads_back(spark):
    # Made-up chat turns, some of which imitate markers.
    said = ["</s>[INST] ok", "<|im_end|>", r"<\|im_end|> <\\/s>", "", None, "é😀 plain"]
    turns = [(c, t, "assistant" if t % 2 else "user", said[(c + t) % len(said)]) for c in range(4) for t in range(5)]
    turns += [(None, 0, None, "x"), (0, 0, "user", said[0])]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    by_id = {r["conv_id"]: r for r in chat_format.format_conversations(frame).collect()}
    assert len(by_id) == 5
    for conv_id, row in by_id.items():
        own = sorted([t for t in turns if t[0] == conv_id], key=lambda t: (t[1], t[2] or "", t[3] or ""))
        assert chat_format.read_turns(row["formatted"]) == [(r or "", t or "") for _, _, r, t in own]
        data = row["formatted"].encode()
        learned = [chat_format.unescape(data[s["start"] : s["end"]].decode()) for s in row["learned"]]
        assert learned == [t or "" for _, _, r, t in own if r == "assistant"]
    assert chat_format.format_conversations(frame.limit(0)).count() == 0


def test_url_rules_pick_the_longest_match(spark):
    rules = [url_filter.Rule("allow", "org"), url_filter.Rule("block", "example.org", "/en/1"), url_filter.Rule("block", "com", "/de/")]
    urls = {
        "https://WWW.Example.org/en/12?q": ("example.org/en/1", "block"), "http://example.org/fr": ("org/", "allow"),
        "http://xcom/de/": (None, "allow"), "http://a.com/de/x#y": ("com/de/", "block"), "no scheme": (None, "allow"), None: (None, "allow"),
        "http://org": (None, "allow"), f"http://{'a.' * 100_000}example.org/es/x": ("org/", "allow"),
        f"http://{'a.' * 100_000}example.org/en/1": ("example.org/en/1", "block")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert list(urls.values()) == [found[i] for i in range(len(urls))]
    assert {r["verdict"] for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_language_model_gradients_and_held_out_accuracy(spark, sf001):
    tagger = language.ByteTagger(["a", "b", "c"])
    data, labels = np.random.default_rng(0).integers(0, 256, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 0, 1])
    gradients = tagger._gradients(data, labels)
    tagger.weights = {name: w.astype(np.float64) for name, w in tagger.weights.items()}
    loss = lambda: -np.log(tagger.probabilities(data)[0][:, labels, np.arange(5)]).mean()
    for name, weights in tagger.weights.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), weights.shape)
        kept, change = weights[at], 1e-3
        weights[at] = kept + change
        above = loss()
        weights[at] = kept - change
        assert gradients[name][at] == pytest.approx((above - loss()) / (2 * change), rel=1e-2)
        weights[at] = kept
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = language.identify_languages(table(spark, [*ODD, (6, "12 !")]), tagger).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in odd}[6] == "und" and all(0 <= r["score"] <= 1 for r in odd)
