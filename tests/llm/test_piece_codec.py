"""Segmentations against the library's own and exact round trips. Texts are made up."""

import os
import random

from tripwright.llm import piece_codec as p

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_unigram_segmentation_matches_the_library(tmp_path):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    rng = random.Random(2)
    pieces = {"▁", *"abcde"} | {"".join(rng.choices("▁abcde"[i > 0 :], k=1)[0] if i else rng.choice("▁abcde") for i in range(rng.randint(2, 5))) for _ in range(120)}
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    for name, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3)):
        model.pieces.add(piece=name, type=kind)
    for piece in sorted(pieces):
        model.pieces.add(piece=piece, score=-rng.uniform(2, 12))
    path = f"{tmp_path}/unigram.model"
    with open(path, "wb") as f:
        f.write(model.SerializeToString())
    codec, library = p.PieceCodec(path), SentencePieceProcessor(model_file=path)
    for _ in range(500):
        text = "".join(rng.choices("abcde xy", weights=[6] * 5 + [5, 1, 1], k=rng.randint(0, 60)))
        # Equal scores may be told apart by rounding only.
        score = lambda ids: sum(library.get_score(i) for i in ids if i)
        got, want = codec.encode([text])[0].tolist(), library.encode(text)
        assert got == want or abs(score(got) - score(want)) < 1e-3 and got.count(0) == want.count(0)


def test_merged_segmentation_matches_the_library(odd_texts):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(5)
    codec, library = p.PieceCodec(MODEL), SentencePieceProcessor(model_file=MODEL)
    runs = ["".join(rng.choices(letters, k=rng.randint(1, 70))) for letters in ("ab ", "aeinrst", "the ing.", "=-_ /", "  x0", "日本🙂é ") for _ in range(200)]
    texts = [*(t or "" for t in odd_texts), *runs, "aaaaaaaaaaaaaaa", "unbelievable internationalisation's 1234,567.89"]
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(texts)


def test_round_trips(documents, odd_texts):
    texts = [*odd_texts, " a  b\n c ", "▁", "\t", "日本語 🙂 x", "é \x00 z"]
    rows = p.encode_pieces(documents(texts), MODEL).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert bool(r.pieces) == bool(texts[r.doc_id])
        assert r.intact or "▁" in texts[r.doc_id]  # the model writes a space like this character
    assert p.encode_pieces(documents([]), MODEL).count() == 0
