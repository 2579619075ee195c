"""The stages that prepare a corpus, one after the other, on made-up documents."""

import random

from pricecast.llm.byte_bpe import encode_documents
from pricecast.llm.decontam import drop_contaminated
from pricecast.llm.jobs import rank_file
from pricecast.llm.near_dups import drop_near_duplicates
from pricecast.llm.pii import mask_personal_data


def test_each_stage_works_on_what_the_last_one_kept(spark, documents):
    draw = random.Random(1)
    text = lambda n: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))
    base, leak, item = text(120), text(40), text(12)
    docs = documents(base, base + " more", f"{leak} {item} {leak}", f"{text(30)} write to a@b.io", None, "")
    items = spark.createDataFrame([("q1", item)], "item_id string, text string")
    kept = mask_personal_data(drop_contaminated(drop_near_duplicates(docs), items))
    assert kept.columns == docs.columns
    encoded = {r.doc_id: r for r in encode_documents(kept, rank_file()).collect()}
    assert set(encoded) == {0, 3, 4, 5}
    assert {r.doc_id: r.text for r in kept.collect()}[3].endswith("write to <EMAIL>")
