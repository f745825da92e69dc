from pathlib import Path

import pytest
import tiktoken

from payrisk.llm.bpe import SPLIT_PATTERN, parse_ranks
from payrisk.llm.chunks import resolve_tokenizer_path
from payrisk.llm.queries import BYTE_BPE_RANKS_FILE


@pytest.fixture(scope="session")
def ranks_path():
    return resolve_tokenizer_path(BYTE_BPE_RANKS_FILE)


@pytest.fixture(scope="session")
def library_bpe(ranks_path):
    ranks = parse_ranks(Path(ranks_path).read_bytes())
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
