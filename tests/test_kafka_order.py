"""Messages of two feeder runs keep their order though Kafka's offsets are shuffled."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from starkeep import spec
from starkeep.plans.star import star_table_from_records
from starkeep.sinks.topic_sink import kafka_messages
from starkeep.sources.topic import sent_order


def test_last_sent_customer_wins(spark):
    # Made-up messages: customer 1 changes their name within a run and again in the next run.
    def run(number, names):
        rows = [(json.dumps({"sale_customer_id": "1", "customer_first_name": n, "global_sale_id": str(i)}),) for i, n in names]
        return kafka_messages(spark.createDataFrame(rows, "value string"), number)

    early, late = run(1, [(1, "Ann"), (2, "Bea"), (900, "Cat")]), run(2, [(1, "Dee"), (2, "Eve")])
    for messages, name in ((early, "Cat"), (early.union(late), "Eve")):
        rows = messages.collect()
        random.Random(3).shuffle(rows)
        records = spark.createDataFrame(rows, messages.schema).select(sent_order().alias("seq"), F.col("value"))
        assert star_table_from_records(records, spec.DIM_CUSTOMER).first().first_name == name
