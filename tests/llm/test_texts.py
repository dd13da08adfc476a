"""Operators on single texts: exact round trips, reference patterns and held-out accuracy."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from storepulse.llm import chat, html_text, language_id, personal_data, segmentations, token_counts
from storepulse.llm.common import tokenizer_bytes

TEXTS = [None, "", " ", "  ", "a ", " a", "a  b", "▁x ▁", "a\n b", "<s> </s>a", "é  \n\n x", "\t日本 語", "x" * 3000 + "  y"]


def numbered(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_token_counts_are_the_tokenizers_own(spark):
    sp = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_bytes())
    got = token_counts.count_tokens(numbered(spark, TEXTS).withColumn("N_TOKENS", F.lit("old")), tokenizer_bytes()).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(sp.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_segmentations_decode_to_the_text(spark):
    for r in segmentations.segment(numbered(spark, TEXTS), tokenizer_bytes()).collect():
        assert r.decoded == (TEXTS[r.doc_id] or "").replace("▁", " ")
        assert len({tuple(s.ids) for s in r.segmentations}) == len(r.segmentations)


def test_text_solved_at_once_takes_bounded_memory():
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(5000)]
    texts, size = [], 0
    while size < segmentations.CHUNK_BYTES:
        texts.append(" ".join(rng.choices(words, k=300)))
        size += len(texts[-1])
    vocabulary = segmentations.Vocabulary(tokenizer_bytes())
    tracemalloc.start()
    try:
        segmentations.sample_texts(texts, [[i] for i in range(len(texts))], vocabulary, 2)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def segmentations_of(text, vocabulary, k, seed):
    return segmentations.sample_texts([text], [[seed]], vocabulary, k)[0]


def test_runs_of_spaces_use_their_own_pieces():
    sp = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_bytes())
    vocabulary = segmentations.Vocabulary(tokenizer_bytes())
    runs = {i for i in range(sp.get_piece_size()) if re.fullmatch("▁▁+", sp.id_to_piece(i))}
    text = "def f(x):\n        return x\n\n  a    b  "
    assert runs and runs <= set(vocabulary.piece.tolist())
    words = segmentations.split_words(text)
    likeliest = vocabulary.spell(segmentations.WordLattices(words, vocabulary).pieces(np.arange(len(words)), {}))
    assert vocabulary.decode(likeliest) == text
    assert sum(i in runs for i in likeliest.tolist()) == sum(i in runs for i in sp.encode(text))
    for seed in range(20):
        for ids, *_ in segmentations_of(text, vocabulary, 3, seed):
            assert vocabulary.decode(ids) == text
    # All ways to cut three spaces and a letter, each with its share of the weight.
    flat = segmentations.Vocabulary(tokenizer_bytes(), sharpness=0.1)
    found = segmentations_of("  b", flat, 50, 1)
    cuts = {tuple(sp.id_to_piece(i) for i in ids.tolist()) for ids, *_ in found}
    assert cuts == {("▁▁▁", "b"), ("▁▁", "▁", "b"), ("▁", "▁▁", "b"), ("▁", "▁", "▁", "b"), ("▁▁", "▁b"), ("▁", "▁", "▁b")}
    assert abs(sum(math.exp(p) for _, p, _ in found) - 1) < 1e-9


def test_words_solved_together_have_the_chances_of_all_their_cuts(monkeypatch):
    vocabulary = segmentations.Vocabulary(tokenizer_bytes(), sharpness=0.5)
    sp = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_bytes())
    weight = {sp.id_to_piece(i): (10 - sp.get_score(i)) ** -0.5 for i in range(sp.get_piece_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}

    def cuts(word):
        if not word:
            return [1.0]
        own = {n: weight.get(word[:n], 64_000**-0.5 if n == 1 else 0) for n in range(1, len(word) + 1)}
        return [w * rest for n, w in own.items() if w for rest in cuts(word[n:])]

    words = ["▁the", "▁", "\n", "▁▁x", "▁\u0378b", "▁nation", "\nab"]
    for near in (64, 2):
        monkeypatch.setattr(segmentations, "NEAR_END", near)
        lattices = segmentations.WordLattices(words, vocabulary)
        for i, word in enumerate(words):
            every = cuts(word)
            assert abs(lattices.chance[i] - max(every) / sum(every)) < 1e-12
            taken = []
            while sum(t[1] for t in taken) < 1 - 1e-6:
                taken.append(lattices.draw(i, taken, np.random.default_rng(i)))
            assert len({t[0] for t in taken}) == len(taken) <= len(every)
            assert np.allclose(sorted(t[1] for t in taken), sorted(x / sum(every) for x in every)[-len(taken) :], atol=1e-6)


def test_samples_follow_the_lattice_without_replacement():
    vocabulary = segmentations.Vocabulary(tokenizer_bytes(), sharpness=0.4)
    draws = [segmentations_of("the", vocabulary, 3, i) for i in range(4000)]
    first = Counter(tuple(d[0][0].tolist()) for d in draws)
    for d in draws[:50]:
        ids, log_p, _ = d[0]
        assert abs(first[tuple(ids.tolist())] / 4000 - math.exp(log_p)) < 0.03
    # Weighting by inclusion scores gives back the whole lattice's probability.
    assert abs(np.mean([sum(math.exp(p) / q for _, p, q in d) for d in draws]) - 1) < 0.02


def test_samples_differ_from_the_likeliest_cut_in_many_words():
    vocabulary = segmentations.Vocabulary(tokenizer_bytes())
    text = " ".join(["Several nations agreed on international standards for measuring the temperature of oceans."] * 20)
    words = segmentations.split_words(text)
    likeliest = vocabulary.decode(vocabulary.spell(segmentations.WordLattices(words, vocabulary).pieces(np.arange(len(words)), {})))
    assert likeliest == text
    lattices = segmentations.WordLattices(words, vocabulary)
    assert np.mean(1 - lattices.chance) > 0.02
    drawn = lattices.draw_all(np.arange(len(words)), np.arange(len(words), dtype=np.uint64))
    assert np.allclose(np.exp(drawn.log_p).max(), lattices.chance.max())


def test_chat_escaping_is_reversible():
    rng = random.Random(1)
    parts = ["\\", "<", "/", "s>", "[", "INST]", "/INST]", "<|im_start|>", "<|im_end|>", "|", "\n", "n"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROL_STRINGS)
        assert chat.unescape_role(chat.escape_role(text)) == text


def test_chat_events_fold_into_final_messages(spark):
    # Conversations made up for this test.
    events = [
        (1, 0, "message", "user", "hi", None), (1, 1, "delta", "assistant", "he", None), (1, 2, "delta", "assistant", "llo", None),
        (1, 3, "regenerate", None, None, None), (1, 4, "delta", "assistant", "yes<|im_end|>", None), (1, 5, "message", "user", "bye", None),
        (2, 0, None, "user", "old", None), (2, 1, "message", "assistant", "answer", None), (2, 2, "edit", None, "new", 0),
        (None, 0, "message", "assistant", None, None),
    ]
    rows = chat.format_conversations(spark.createDataFrame(events, "conv_id long, seq long, kind string, role string, text string, target int")).collect()
    turns = {r.conv_id: chat.parse_turns(r.formatted) for r in rows}
    assert turns == {1: [("user", "hi"), ("assistant", "yes<|im_end|>"), ("user", "bye")], 2: [("user", "new")], None: [("assistant", "")]}
    masked = {r.conv_id: [chat.unescape(r.formatted[s.start : s.end]) for s in r.loss_spans] for r in rows}
    assert masked == {1: ["yes<|im_end|>"], 2: [], None: [""]}


# Invented strings in the shape of personal data.
PERSONAL = [
    "a@b.cx%@d.e a@b.c@d.e.f 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4", "😀 x@y.z 4111 1111 1111 1111 4111-1111-1111-1112",
    "1" * 20000, "+1 (555) 123-4567 +49 30 1234567 +1 2 3", "a" * 30000 + "@b.c", "1-2-" * 5000, None, "", "x.y@z..a a@b-c.d-e.",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_exact_kinds_of_personal_data(spark):
    spans = personal_data.span_list(F.filter(personal_data.candidates(F.col("text")), lambda s: s["kind"].isin(personal_data.BASE_KINDS)))
    for i, found in numbered(spark, PERSONAL).select("doc_id", spans).collect():
        expected = [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, PERSONAL[i] or "") if is_valid(k, m[0])]
        assert found == ",".join(expected)


def test_redaction_replaces_each_span_once(spark):
    got = personal_data.redact_documents(numbered(spark, ["mail a@b.cd now", "+1 5551234567 x", None, "clean"])).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["mail [EMAIL] now", "[PHONE] x", None, "clean"]


def test_names_and_secrets_are_found_by_any_labeler(spark):
    # Names and secrets made up for this test.
    texts = {
        "my name is Olga Petrova, hello": "my name is [NAME], hello",
        "ask Dr. Maria Lopez Garcia today": "ask [NAME] today",
        "then John O'Neil-Smith left": "then [NAME] left",
        "dear Maria de la Cruz, hi": "dear [NAME], hi",
        "password: hunter2 works": "password: [SECRET] works",
        'api_key = "p4$$w.rd!" set': 'api_key = "[SECRET]" set',
        "token=ab12. Next": "token=[SECRET]. Next",
        "name is Olga" + " Olga" * 20000: "name is [NAME]",
    }
    plain = ["a flight from Paris", "The key: none", "Nothing Here", "done by Monday"]
    for copies in (1, 300):
        rows = [*texts, *plain * copies]
        got = personal_data.redact_documents(numbered(spark, rows)).orderBy("doc_id").collect()
        assert [r.text for r in got] == [*texts.values(), *plain * copies]


def test_labelers_reliability_comes_from_the_corpus():
    form_only = (True, False, False)
    trusted = [((True, True, True), 400), (form_only, 100), ((True, False, True), 300), ((True, True, False), 300), ((False, False, True), 200)]
    noisy = [((True, True, True), 20), (form_only, 3000), ((False, True, True), 300)]
    chances = [dict(zip((v for v, _ in rows), personal_data.estimate_reliabilities(rows), strict=True)) for rows in (trusted, noisy)]
    assert chances[0][form_only] > personal_data.LEAST_CHANCE > chances[1][form_only]


def test_spans_of_tables_with_clashing_names(spark):
    rows = numbered(spark, ["mail a@b.cd now"]).withColumn("spans", F.lit("kept")).withColumn("SPANS_", F.lit("too"))
    assert [tuple(r) for r in personal_data.redact_documents(rows).collect()] == [(0, "mail [EMAIL] now", "kept", "too")]


def test_languages_of_held_out_texts(spark, sf001):
    rows = language_id.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = rows.where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    model = language_id.train(["the cat sat"] * 10 + ["le chat est"] * 10, ["en"] * 10 + ["fr"] * 10)
    odd = language_id.identify(numbered(spark, [None, "", "12 !", "the cat"]), model).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.rejected) for r in odd] == [("und", True)] * 3 + [("en", False)]


def test_languages_are_learned_from_whole_texts(spark):
    # Every text opens with the same long menu, whatever its language.
    menu, rng = "home search login " * 150, random.Random(8)
    words = {"en": "the cat sat with their other things".split(), "fr": "le chat est dans une belle maison".split()}
    rows = [(menu + " ".join(rng.choices(words[k], k=600)), k) for k in words for _ in range(40)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    got = language_id.identify(numbered(spark, [" ".join(w * 20) for w in words.values()]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == list(words) and min(r.score for r in got) > 0.9


def test_languages_with_few_texts_repeated_often_are_learned(spark):
    rng = random.Random(4)
    words = {"en": "the cat sat with their other things".split(), "nl": "het is een mooie dag voor ons allemaal".split()}
    texts = {k: [" ".join(rng.choices(words[k], k=30)) for _ in range(n)] for k, n in (("en", 600), ("nl", 5))}
    rows = [(t, "en") for t in texts["en"]] + [(t, "nl") for t in texts["nl"]] * 4000
    model = language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), per_language=200)
    assert model.languages == ["en", "nl"]
    got = language_id.identify(numbered(spark, [texts["en"][0], texts["nl"][0]]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en", "nl"]


def test_article_text_of_held_out_pages(spark):
    model, known, wrong, total = html_text.train(html_text.labelled_pages()), {}, 0, 0
    for page, article in html_text.labelled_pages(150, seed=99):
        blocks = html_text.leaf_blocks(page)
        labels = model.decode([html_text.features(b, known) for b in blocks])
        wrong += sum((b.text in article) != bool(label) for b, label in zip(blocks, labels, strict=True))
        total += len(blocks)
    assert wrong < 0.01 * total
    page = '<nav><a href="/">Menu</a></nav><article><h1>A &amp; B</h1><p>One<br>two <b>three<p title="x>y">Four<!-- no --></article><footer>End'
    rows = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert [r.text for r in html_text.extract_text(rows, model).orderBy("page_id").collect()] == ["A & B\nOne two three\nFour", "", ""]


# Pages written by hand for this test, each with its article text.
HAND_WRITTEN = {
    """<body><div><a href="/">Home</a> | <a href="/n">News</a></div><div><h1>Storm reaches the coast</h1>
    <p>Heavy rain fell on Tuesday, and two roads were closed.</p><p>The council expects them to open by Friday.</p></div>
    <div>© 2023 The Daily Example</div></body>""": "Storm reaches the coast\nHeavy rain fell on Tuesday, and two roads were closed.\nThe council expects them to open by Friday.",
    """<body><header><h1>The Daily Example</h1></header><article><header><h1>Storm reaches the coast</h1></header>
    <p>Heavy rain fell on Tuesday, and two roads were closed.</p></article><footer><p>All rights reserved.</p></footer></body>""": "Storm reaches the coast\nHeavy rain fell on Tuesday, and two roads were closed.",
    """<body><div id="wrap"><div class="nav"><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></div><div><div>
    <h2>How to bake bread</h2><p>Mix flour, water, salt and yeast; then wait for an hour.</p><ul><li>500 g of flour</li><li>7 g of yeast</li></ul>
    <p>Bake it until the crust is brown.</p></div></div><div class="sidebar"><p>Sign up for our weekly letter.</p></div></div></body>""": "How to bake bread\nMix flour, water, salt and yeast; then wait for an hour.\n500 g of flour\n7 g of yeast\nBake it until the crust is brown.",
    """<body><main><h1>Results</h1><p>The team won, although it rained.</p></main><section id="comments"><h3>Comments</h3>
    <p>Great match, I was there with my family.</p></section></body>""": "Results\nThe team won, although it rained.",
    """<body><nav><a href="/">Start</a></nav></body>""": "",
}


def test_article_text_of_hand_written_pages(spark):
    rows = spark.createDataFrame(list(enumerate(HAND_WRITTEN)), "page_id long, html string")
    got = html_text.extract_text(rows, html_text.train(html_text.labelled_pages())).orderBy("page_id").collect()
    assert [r.text for r in got] == list(HAND_WRITTEN.values())
