"""Encoding, secrets, chats, shards and statistics against public libraries, plain versions and round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import pytest
import tiktoken

from samples import split_words
from monthfact.llm.byte_bpe import PATTERN, decoded_documents, encoded_documents
from monthfact.llm.chat_tree import packed_conversations, parsed_turns, read_back
from monthfact.llm.quality_rules import judged_documents
from monthfact.llm.secret_scan import redacted, secret_spans
from monthfact.llm.shards import byte_shards
from monthfact.llm.text_stats import document_stats


def test_ids_equal_the_public_library_and_decode_to_the_text(corpus, odd_texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    known = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
    rows = [(i, t) for i, t in odd_texts if len(t or "") < 100_000]
    rows += [(2000, "it's   a b \r\n\r\n 12 é!"), (2001, "<|endoftext|>"), (2002, "  lead"), (2003, "trail ")]
    encoded = encoded_documents(corpus(rows), ranks, ["doc_id"])
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in rows}
    decoded = decoded_documents(encoded, ranks, ["doc_id"]).collect()
    assert {r.doc_id: r.text_bytes.decode() for r in decoded} == {i: t or "" for i, t in rows}


def test_secrets():
    # All values are made up for the test.
    text = ('é k = "abXd93kf" + "93kdkQx1"\nclient_secret_value: k\nPassWord=short\npasswd = "Zx9-kq"\n'
            f'{{"auth_key": "q8Zk2mN1pR"}}\nname: "Alice Wonder"\nAKIA{"Z9" * 8} {"0af1" * 6}')
    found = [(str(s).split(":")[0], text[s.start : s.end]) for s in secret_spans(text)]
    assert found == [("literal", "abXd93kf"), ("literal", "93kdkQx1"), ("assign", 'passwd = "Zx9-kq'),
                     ("literal", "q8Zk2mN1pR"), ("access", "AKIA" + "Z9" * 8), ("hex", "0af1" * 6)]
    assert not secret_spans(redacted(text)) and "Alice Wonder" in redacted(text)
    assert secret_spans(None) == secret_spans("") == [] and redacted(None) is None


def test_the_whole_literal_is_redacted():
    # Passwords made up for the test.
    assert redacted('db_password = "hunter2!xK9#qLm"') == 'db_[SECRET]"'
    assert redacted('passwd = "Zx9-kq!"; n = 1') == '[SECRET]"; n = 1'


def test_secrets_may_begin_with_any_sign():
    # Passwords made up for the test.
    for value in ("!Xk29mQ7vLp", "#Xk29mQ7vLp", "éXk29mQ7vLp"):
        assert redacted(f'Mail settings\nsmtp_pwd = "{value}"\n') == 'Mail settings\nsmtp_pwd = "[SECRET]"\n'


@pytest.mark.parametrize("line", [
    'os.environ["API_SECRET"] = "{}"', "settings['db']['pwd'] = '{}'", 'password: str = "{}"', 'db_pwd: str | None = "{}"',
    'smtp_pwd: Optional[str]="{}"', '# db_pwd = "{}"', "x = 1  // don't use: db_pwd = '{}'", "#db_pwd: {}", "note: db_pwd = {}"])
def test_targets_of_assignments(line):
    value = "q!8Zk2mN1pR"  # made up
    assert redacted(line.format(value)) == line.format("[SECRET]")
    assert redacted("greeting: str = 'Good-Morning-42'\n" + line.format("")) == (
        "greeting: str = 'Good-Morning-42'\n" + line.format(""))


@pytest.mark.parametrize("limits", [{}, {"max_chars": 50, "max_leaves": 2}])
def test_conversations_read_back(spark, corpus, limits):
    control = r"</s>[INST] ok \[/INST] <\s> [\\INST]"  # made up: control strings, some already escaped
    turns = [(c, t, "assistant" if t % 2 else "user", f"turn {t} of {c % 3 if t > 1 else 0} {control}")
             for c in range(12) for t in range(c % 4 + 1)]
    turns += [(20, 0, None, None), (20, None, "a\nb\\n", control), (21, 1, "assistant", "x"), (21, 1, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_back(packed_conversations(table, **limits)).collect()}
    for c in {t[0] for t in turns}:
        own = sorted(((t is not None, t or 0, r or "", x or "") for i, t, r, x in turns if i == c))
        said = "".join(f"{r}\n{x}\n" for _, _, r, x in own)
        loss = "".join(x for _, _, r, x in own if r == "assistant")
        assert got[c].n_turns == len(own) and got[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert len(got) == 14
    packs = packed_conversations(table.where("conv_id in (4, 8, 0)")).collect()
    assert sum(p.text.count("turn 0 of 0") for p in packs) <= len(packs)
    assert parsed_turns("") == []


def test_a_long_conversation_is_spread_over_packs(spark, corpus):
    # Made up: conversation 5 and the turns without an id hold most rows.
    turns = [(5 if t % 3 else None, t, "assistant" if t % 2 else "user", f"{t} said") for t in range(9000)]
    turns += [(c, t, "user", "short") for c in (4, 6) for t in range(2)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    packs = packed_conversations(table, max_chars=2000)
    assert max(len(p.text) for p in packs.collect()) < 10_000
    got = {r.conv_id: r for r in read_back(packs).collect()}
    assert set(got) == {None, 4, 5, 6}
    for c in got:
        own = [(r, x) for i, _, r, x in turns if i == c]
        said = "".join(f"{r}\n{x}\n" for r, x in own)
        loss = "".join(x for r, x in own if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_no_conversations(spark, corpus):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_back(packed_conversations(none)).count() == 0


def test_shards_are_contiguous_and_balanced(corpus, odd_texts):
    rows = sorted(((r.doc_id, r.size, r.shard, r.slot) for r in byte_shards(corpus(odd_texts), 4).collect()))
    assert [(i, s) for i, s, _, _ in rows] == sorted((i, len((t or "").encode()) + 1) for i, t in odd_texts)
    shards = [r[2] for r in rows]
    assert shards == sorted(shards)
    for k in set(shards):
        own = [r for r in rows if r[2] == k]
        assert [r[3] for r in own] == list(range(len(own)))
    total, largest = sum(r[1] for r in rows), max(r[1] for r in rows)
    assert all(abs(sum(r[1] for r in rows if r[2] == k) - total / 4) <= largest for k in range(4))


def test_text_statistics(corpus, odd_texts):
    texts = odd_texts + [(3000, "a|b\n\na|b\n a|b\n \n#"), (3001, "p q p q p q r")]
    for r in document_stats(corpus(texts), ["doc_id"]).collect():
        text = dict(texts)[r.doc_id] or ""
        w = split_words(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k, g in enumerate(zip(w, w[1:], w[2:])) if windows[g] > 1 for j in range(3)}
        lines = Counter(line for line in text.split("\n") if split_words(line))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()),
            len(repeated))


def test_quality_limits_follow_the_documents(corpus):
    # Made up: ordinary texts, and one full of symbols.
    ordinary = [(i, " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(80))) for i in range(60)]
    judged = {r.doc_id: r for r in judged_documents(
        corpus(ordinary + [(100, " ".join(f"w{k}$$$" for k in range(80))), (101, None)])).collect()}
    assert all(judged[i].kept for i, _ in ordinary)
    assert not judged[100].kept and not judged[100].base_failed and judged[101].base_failed
    assert judged_documents(corpus([(1, "x")]).where("false")).isEmpty()
