"""Build training conversations from reply trees using only DataFrame operations.

Paths are computed by pointer jumping: each self-join on ids doubles the distance covered, so a
thread of 1,000 replies takes ten joins. Message text is excluded from these joins and is never
materialized. It is attached to the selected paths in the last step, where a task holds one path
at a time, never a whole tree.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.chat_template import ChatTemplate
from wakeline.runtime import materialize, scratch_scope


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert conversations (``conv_id``, ``turn``, ``role``, ``text``) to single-branch trees.

    Every row, including duplicates, becomes a message that replies to the previous row. Rows are
    ordered by turn (nulls last), then by role and text. Each conversation is numbered in a single
    task, since it ends up in a single value anyway.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    numbered = turns.select(
        "conv_id", F.row_number().over(turn_window).alias("place"), "role", "text"
    )
    return numbered.selectExpr(
        "conv_id",
        "place AS message_id",
        "nullif(place - 1, 0) AS parent_id",
        "role",
        "text",
        "CAST(NULL AS double) AS score",
    )


def format_reply_trees(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), branches: int = 1
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per path.

    Reads ``conv_id`` (the tree id), ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``. Returns ``conv_id``, ``leaf_id``, ``branch_rank`` (1-based), ``branch_score`` (the
    mean score along the path), the ``formatted`` text, and ``loss_spans``: the ``start`` (0-based)
    and ``length``, in code points, of each message text from a trained role.

    Ties are broken by longer path, then by smaller leaf id. A null or NaN score is treated as 0,
    and a null role or text as empty. Null is a valid tree or message id, but a message with a null
    id has no replies. A message whose parent is missing is a root. Messages in or below a cycle
    have no root and are dropped. Rows with the same ids are deduplicated, keeping the greatest by
    score, parent, role and text. Text is never truncated. Empty input returns an empty result.
    """
    return _render_conversations(
        _attach_message_content(messages, _materialize_best_paths(messages, branches)),
        template,
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format linear conversations, shuffling the text only once.

    Equivalent to :func:`turns_to_reply_trees` followed by :func:`format_reply_trees`. A thread's
    structure does not depend on its content, so its path is computed with blank roles and text.
    """
    blank_turns = turns.withColumns({"role": F.lit(""), "text": F.lit("")})
    path_steps = _materialize_best_paths(turns_to_reply_trees(blank_turns), branches=1)
    # Co-partition the steps with the numbered turns to avoid shuffling the turns again.
    return _render_conversations(
        _attach_message_content(
            turns_to_reply_trees(turns), path_steps.repartition("conv_id")
        ),
        template,
    )


def _dedup_sort_key(*content_cols: str) -> Column:
    """Build the sort key for deduplicating rows with the same ids. The greatest is kept."""
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    return F.struct(score.alias("score"), "parent_id", *content_cols)


def _node_key(conv_id_col: str, message_id_col: str) -> Column:
    """Combine a message's ids into a null-safe struct join key."""
    return F.struct(
        F.col(conv_id_col).alias("conv_id"), F.col(message_id_col).alias("message_id")
    )


def _materialize_best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Materialize each selected ``branch``'s message ids, with their ``height`` above its leaf."""
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        F.max(_dedup_sort_key()).alias("version")
    )
    parent_links = deduplicated.select("conv_id", "message_id", "version.*").select(
        _node_key("conv_id", "message_id").alias("node"),
        F.when(F.col("parent_id").isNotNull(), _node_key("conv_id", "parent_id")).alias(
            "above"
        ),
        F.lit(1).alias("length"),
        "score",
    )
    with scratch_scope(messages.sparkSession) as keep:
        return keep(
            _select_top_branches(materialize(parent_links), branches).select(
                "node.*", "branch", "height"
            )
        )


def _select_top_branches(parent_links: DataFrame, branches: int) -> DataFrame:
    """Rank leaves by mean path score and return every ``node`` on the top paths."""
    paths, jump_tables = _compute_root_paths(parent_links)
    parent_nodes = (
        parent_links.filter("above IS NOT NULL").selectExpr("above AS node").distinct()
    )

    mean_score = F.col("score") / F.col("length")
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        mean_score.desc(), F.desc("length"), "node"
    )
    ranked_leaves = paths.join(parent_nodes, "node", "left_anti").withColumn(
        "branch_rank", F.row_number().over(rank_window)
    )
    leaf_id = F.col("node.message_id").alias("leaf_id")
    branch = F.struct(leaf_id, "branch_rank", mean_score.alias("branch_score"))
    path_steps = ranked_leaves.filter(F.col("branch_rank") <= branches).select(
        branch.alias("branch"), "node", F.lit(0).alias("height")
    )
    # Every height is a sum of distinct powers of two. Taking long jumps first delays row growth.
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        stack_expr = (
            f"stack(2, node, height, above, height + {1 << power}) AS (node, height)"
        )
        expanded = path_steps.join(jump_table, "node", "left").selectExpr(
            "branch", stack_expr
        )
        path_steps = expanded.filter("node IS NOT NULL")
    return path_steps


def _compute_root_paths(parent_links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and total ``score`` of each node's root path, and the jump tables.

    Jump table ``k`` gives the ancestor ``2 ** k`` levels ``above`` each node that has one.
    """
    resolved = [parent_links.filter("above IS NULL")]
    jump_tables = []
    pending = parent_links.filter("above IS NOT NULL")
    previous_count = 0
    # If an iteration resolves no paths, only nodes in or below a cycle remain.
    while (pending_count := pending.count()) not in (0, previous_count):
        jump_tables.append(pending.select("node", "above"))
        all_paths = reduce(DataFrame.union, resolved, pending)
        ancestor_paths = all_paths.selectExpr(
            "node AS above", "struct(above, length, score) AS upper"
        )
        extended = materialize(
            pending.join(ancestor_paths, "above", "left").selectExpr(
                "node",
                "upper.above",
                "length + coalesce(upper.length, 0) AS length",
                "score + coalesce(upper.score, 0) AS score",
            )
        )
        resolved.append(extended.filter("above IS NULL"))
        pending = extended.filter("above IS NOT NULL")
        previous_count = pending_count
    return reduce(DataFrame.union, resolved), jump_tables


def _attach_message_content(messages: DataFrame, path_steps: DataFrame) -> DataFrame:
    """Add ``role`` and ``text`` to each path step. A message has at most one step per branch.

    A single aggregation deduplicates the messages and matches them to their steps. Unlike a join,
    it needs no shuffle when both sides are partitioned by ``conv_id``.
    """
    key_cols = ["conv_id", "message_id"]
    versions = messages.select(
        *key_cols, _dedup_sort_key("role", "text").alias("version")
    )
    positions = path_steps.select(*key_cols, F.struct("branch", "height").alias("step"))
    return (
        versions.unionByName(positions, allowMissingColumns=True)
        .groupBy(key_cols)
        .agg(F.max("version").alias("version"), F.collect_list("step").alias("steps"))
        .filter("version IS NOT NULL")
        .select("conv_id", "version.role", "version.text", F.inline("steps"))
    )


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    path_cols = ["conv_id", "branch"]
    turn_parts = turns.select(
        *path_cols,
        (-F.col("height")).alias("place"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
        template.header(F.col("role")).alias("header"),
        template.escape(F.col("text")).alias("body"),
    )
    body_len = F.length("body")
    footer_len = len(template.footer)
    running_window = Window.partitionBy(path_cols).orderBy("place")
    body_start = (
        F.sum(F.length("header") + body_len + footer_len).over(running_window)
        - footer_len
        - body_len
    )
    loss_span = F.when(F.col("trained"), F.struct("start", body_len.alias("length")))
    turn = F.struct(
        "place", F.concat("header", "body", F.lit(template.footer)).alias("rendered")
    )
    return (
        turn_parts.withColumn("start", body_start.cast("int"))
        .groupBy(path_cols)
        .agg(
            F.array_join(F.sort_array(F.collect_list(turn))["rendered"], "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
        .select("conv_id", "branch.*", "formatted", "loss_spans")
    )
