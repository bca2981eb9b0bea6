import os
import struct

import pytest
from tokenizers import Tokenizer

from offerloom.llm.storage import create, new_folder, opened
from offerloom.llm.token_files import FrameReader, FrameWriter, read_tokens, text_encoder, word_encoder, write_tokens


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def ids_of(df):
    return [(r.doc_id, r.start, list(struct.unpack(f"<{r.n_tokens}I", r.ids))) for r in df.orderBy("start").collect()]


def test_files_give_back_all_ids_in_order(spark, documents, prose, tokenizer_json):
    texts = [prose(k, 5 * k) for k in range(60)] + [None, "", "It's ﬁne: ÀÉ é x y 12.5 «quoted» 日本語", "word " * 30_000 + "x" * 5_000]
    rows = [(k * 7 % 101, t) for k, t in enumerate(texts)] + [(None, "no id"), (3, "again"), (3, "again")]
    index = write_tokens(documents(rows), new_folder(spark, "tokens"), tokenizer_json, end_id=1)
    got = ids_of(read_tokens(index, lambda ids: (ids,), "ids binary"))
    tokenizer, at = Tokenizer.from_str(tokenizer_json), 0
    wanted = sorted((-1 if i is None else i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows)
    assert sorted((-1 if i is None else i, ids) for i, _, ids in got) == wanted
    for (i, start, ids), (want, _) in zip(got, wanted):
        assert (start, -1 if i is None else i) == (at, want)
        at += len(ids)


def test_some_documents_can_be_read_alone(spark, documents, prose, tokenizer_json):
    index = write_tokens(documents([(k, prose(k, 50)) for k in range(40)]), new_folder(spark, "tokens"), tokenizer_json, end_id=1)
    all_ids = {i: ids for i, _, ids in ids_of(read_tokens(index, lambda ids: (ids,), "ids binary"))}
    some = ids_of(read_tokens(index.where("doc_id % 9 = 4"), lambda ids: (ids,), "ids binary"))
    assert {i: ids for i, _, ids in some} == {i: all_ids[i] for i in (4, 13, 22, 31)}


def test_encoders_agree_where_white_space_is_dropped(tokenizer_json, prose):
    texts = [prose(1, 300), None, "don't  STOP\tit'll"]
    # made-up texts about the tokenizer's added tokens
    texts += ["ends with <|endoftext|> here", "<|endoftext|>.", "a<|startoftext|>b <|endoftext|>", "in capitals <|ENDOFTEXT|> it is text", "<|endoftext"]
    assert word_encoder(tokenizer_json)(texts) == text_encoder(tokenizer_json)(texts)


def test_frames_are_read_alone_and_checked(spark):
    path, stream = create(new_folder(spark, "frames"), ".zst")
    data, writer = bytes(range(256)) * 40, FrameWriter(stream, frame_bytes=1000)
    for at in range(0, len(data), 77):
        writer.write(data[at : at + 77])
    writer.close()
    reader = FrameReader(opened(path))
    assert len(reader.table) == 11 and reader.read(2990, 1020) == data[2990:4010] and reader.read(0, len(data)) == data
    start, packed, full, check = reader.table[5]
    reader.table[5] = (start, packed, full, check ^ 1)
    with pytest.raises(ValueError):
        reader.read(5500, 1)


def test_empty_table(spark, documents, tokenizer_json):
    assert write_tokens(documents([]), new_folder(spark, "tokens"), tokenizer_json, end_id=1).collect() == []
