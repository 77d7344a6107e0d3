"""The forward pass adds up every way to cut a word into pieces."""

from __future__ import annotations

import base64

import numpy as np

from tillmatch.llm.language import LanguageModel, read_pieces


def all_cuts(word: bytes, share: dict[bytes, float]) -> float:
    if not word:
        return 1.0
    return sum(share[word[:n]] * all_cuts(word[n:], share) for n in range(1, len(word) + 1) if word[:n] in share)


def test_sums_all_segmentations(tmp_path):
    pieces = [b" The", b"straightforward", b"straight", b"for", b"forward", b"ward", b"ight", b"\xc3\xa9", b"t", b"th", b"he"]
    path = tmp_path / "pieces"
    path.write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(pieces)))
    found = read_pieces(str(path))
    names = sorted({p.strip().lower() for p in pieces} | {bytes([b]) for b in range(256)})
    assert found.count == len(names)
    random = np.random.default_rng(3)
    shares = np.vstack([random.dirichlet(np.ones(len(names)), 2).T, np.zeros((1, 2))])

    words = [b"straightforward", b"The", b"forwards", "été".encode(), b"x", b"straightforwardstraight"]
    ends = np.cumsum([len(w) for w in words])
    scores = LanguageModel(["a", "b"], found, shares).word_scores(
        np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends
    )
    for i in range(2):
        share = dict(zip(names, shares[:, i]))
        assert np.allclose(scores[:, i], [np.log(all_cuts(w.lower(), share)) for w in words])
