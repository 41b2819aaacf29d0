"""What encoding and compressing token ids have to do."""

import os

import numpy as np

from feedweave.llm import token_files


def test_pairs_too_rare_for_a_rule_are_not_counted(monkeypatch):
    # A very frequent pair, then many others that are too rare to be replaced in the same pass.
    rare = np.random.default_rng(2).permutation(np.repeat(np.arange(2000), 30))
    ids = np.concatenate([np.tile([5000, 5001], 20_000), np.column_stack([rare + 10_000, rare + 20_000]).ravel()])
    sizes, unique = [], np.unique
    monkeypatch.setattr(np, "unique", lambda a, **kw: sizes.append(len(a)) or unique(a, **kw))
    symbols, rules, first = token_files.compress(ids)
    assert sizes[0] < len(ids) / 3
    known = [[int(i)] for i in range(first)]
    for a, b in rules.tolist():
        known.append(known[a] + known[b])
    assert sum((known[s] for s in symbols.tolist()), []) == ids.tolist()


def test_words_with_accents_capitals_and_punctuation_need_no_whole_encoding(monkeypatch):
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Élan café. Größe!? ÑANDÚ) don't... naïve%%% Plain, words&&"
    whole, encoded = encoder._encode(text), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda word: encoded.append(word) or encode(word))
    assert encoder(text) == whole
    assert sorted(encoded) == ["!?", "%%%", "&&", ")", ",", ".", "...", "don't"]
