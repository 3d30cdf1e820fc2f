import os
from pathlib import Path

import pytest

from vigilmesh.llm.linking import TILE_BYTES
from vigilmesh.llm.perplexity import BLOCK_BYTES
from vigilmesh.llm.repeated_spans import SUFFIXES_PER_BUCKET
from vigilmesh.session import BROADCAST_BYTES, TASK_ROWS


@pytest.fixture(scope="session")
def tight(spark):
    """Return a session that splits small corpora into many blocks and avoids large broadcasts."""
    session = spark.newSession()
    limits = {
        BROADCAST_BYTES: 0,
        TASK_ROWS: 50,
        TILE_BYTES: 100_000,
        BLOCK_BYTES: 2000,
        SUFFIXES_PER_BUCKET: 4000,
    }
    for limit, value in limits.items():
        session.conf.set(limit.setting, value)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session


@pytest.fixture(params=["spark", "tight"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizers_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])
