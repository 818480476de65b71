import pyarrow as pa
import pytest

from tillpoint.llm.common import split_words


@pytest.mark.parametrize("lower", [False, True])
def test_slices_split_like_whole_arrays(lower):
    texts = ["Ünï  CÖDE\x0bé", " ", "A b a B", "ña ÑA Na", "", "last\tWORD "]
    whole = pa.array(texts, pa.string())
    for start in range(len(texts)):
        offsets, codes, vocabulary = split_words(whole.slice(start), lower=lower)
        found = [[vocabulary[int(c)].as_py() for c in codes[a:b]] for a, b in zip(offsets[:-1], offsets[1:])]
        folded = [t.translate({i: i + 32 for i in range(65, 91)} if lower else {}) for t in texts[start:]]
        assert found == [[w for w in t.replace("\t", " ").replace("\x0b", " ").split(" ") if w] for t in folded]
