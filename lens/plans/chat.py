"""Analytics-chat jobs: relevance gate, pending questions, log export, answers.

Conversations are grouped by ``conv_id`` with partial aggregates
(``max_by``, ``max``) or one sorted ``collect_list`` per conversation, which is
bounded by the turns of one conversation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.operators.ranking import with_scalars
from lens.plans.enrich import order_lines
from lens.session import work_path
from lens.sources.tables import Sources

#: Keywords that mark a question as being about the marketplace data.
RELEVANCE_KEYWORDS = ("order", "customer", "product", "sales", "revenue", "date", "city",
                      "delivery", "rating", "review", "dataset", "data", "chart", "graph",
                      "top", "bottom", "average", "mean", "max", "min", "count", "sum")


def is_relevant(text) -> F.Column:
    """True when the lower-cased text contains any keyword as a substring (null → false)."""
    low = F.lower(F.col(text) if isinstance(text, str) else text)
    hit = reduce(lambda a, b: a | b, [low.contains(k) for k in RELEVANCE_KEYWORDS])
    return F.coalesce(hit, F.lit(False))


def relevance_table(messages: DataFrame) -> DataFrame:
    return (messages.filter(F.col("role") == "user")
            .select("conv_id", "turn", is_relevant("text").alias("is_relevant")))


def chat_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user chat message passes the data-keyword gate."""
    return relevance_table(Sources(spark, data_dir).chat_messages)


def pending_questions(messages: DataFrame) -> DataFrame:
    """Per conversation: the last user message before the final turn (non-null text)."""
    last_turn = messages.groupBy("conv_id").agg(F.max("turn").alias("last_turn"))
    users = (messages.filter((F.col("role") == "user") & F.col("text").isNotNull())
             .join(last_turn, "conv_id").filter(F.col("turn") < F.col("last_turn")))
    return users.groupBy("conv_id").agg(
        F.max_by(F.struct("turn", "text"), "turn").alias("q")).select(
        "conv_id", F.col("q.turn").alias("turn"), F.col("q.text").alias("text"))


def chat_last_user_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conversation, the last user message before the final turn."""
    return pending_questions(Sources(spark, data_dir).chat_messages)


def conversation_logs(messages: DataFrame) -> DataFrame:
    """One JSON log per conversation: messages in turn order as {role, type, content}."""
    entry = F.struct(F.col("turn"), F.struct(
        F.col("role").alias("role"), F.lit("text").alias("type"),
        F.col("text").alias("content")).alias("m"))
    grouped = messages.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("turns"), F.array_sort(F.collect_list(entry)).alias("entries"))
    return grouped.select(
        "conv_id", "turns",
        F.to_json(F.transform("entries", lambda e: e["m"]),
                  {"ignoreNullFields": "false"}).alias("log_json"))


def chat_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the conversation logs as JSON files (one record per conversation)."""
    logs = conversation_logs(Sources(spark, data_dir).chat_messages)
    path = work_path(spark, "chat_logs", data_dir)
    logs.write.mode("overwrite").json(path)
    return spark.read.schema(logs.schema).json(path)


def answer_measures() -> list[tuple[str, str, F.Column]]:
    """Question words mapped to the measure that answers them over the wide table."""
    return [
        ("revenue", "total revenue", F.sum("revenue").cast("double")),
        ("sales", "total revenue", F.sum("revenue").cast("double")),
        ("order", "orders", F.count_distinct("order_id").cast("double")),
        ("customer", "customers", F.count_distinct("customer_unique_id").cast("double")),
        ("product", "products", F.count_distinct("product_id").cast("double")),
        ("delivery", "average delivery days", F.avg("delivery_days")),
        ("city", "customer cities", F.count_distinct("customer_city").cast("double")),
    ]


REFUSAL = "I can only answer questions about the marketplace data."


def answer_table(messages: DataFrame, wide: DataFrame) -> DataFrame:
    """Answer each conversation's pending question from the wide order table.

    Questions that fail the relevance gate get the refusal text. Relevant ones
    are answered with the measures their words ask for (all measures come from
    one aggregate over the wide table, attached as scalar subqueries).
    """
    questions = pending_questions(messages).withColumn("relevant", is_relevant("text"))
    table = answer_measures()
    measures = wide.agg(*[m.alias(f"m{i}") for i, (_, _, m) in enumerate(table)])
    low = F.lower(F.col("text"))
    parts = [F.when(low.contains(word), F.format_string(f"{label}: %.2f", F.col(f"m{i}")))
             for i, (word, label, _) in enumerate(table)]
    found = F.filter(F.array(*parts), lambda p: p.isNotNull())
    answered = with_scalars(questions, measures)
    answer = (F.when(~F.col("relevant"), F.lit(REFUSAL))
              .when(F.size(found) == 0, F.format_string("orders: %.0f, total revenue: %.2f",
                                                        F.col("m2"), F.col("m0")))
              .otherwise(F.array_join(found, "; ")))
    return answered.select("conv_id", "turn", F.col("text").alias("question"),
                           F.col("relevant").alias("is_relevant"), answer.alias("answer"))


def chat_question_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each pending question from the wide order table, gated by relevance."""
    src = Sources(spark, data_dir)
    people = src.customers.select("customer_id", "customer_unique_id", "customer_city")
    lines = order_lines(src, ("order_id", "customer_id", "product_id", "revenue", "delivery_days"))
    return answer_table(src.chat_messages, lines.join(people, "customer_id", "left"))

