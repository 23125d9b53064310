"""Entry points of the incremental stage-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators import actions as act
from deskpulse.plans import incremental as inc
from deskpulse.plans import state_history as hist
from deskpulse.plans.common import Tables


def upsert_interactions_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The interaction table kept current by merging each arrival day in turn."""
    t = Tables(spark, root)
    return inc.upsert_interactions(spark, t.messages, t.folder("interactions_incremental"))


def customer_state_upsert(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Per-customer case table merged batch by batch from the tagged pairs."""
    t = Tables(spark, root)
    tagged = act.tag_interactions(t.messages, t.lexicon)
    return inc.upsert_customer_states(spark, tagged, f"{t.folder('customer_states')}/states", batches)


def customer_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's issue states with the periods they held, merged one arrival day at a time."""
    t = Tables(spark, root)
    return hist.update_history(spark, hist.customer_states(t.messages, t.lexicon), t.folder("state_history"))
