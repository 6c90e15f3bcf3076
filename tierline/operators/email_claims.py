"""Resolves email ownership as if claims were applied strictly in sequence.

A claim is granted if nobody holds the email at that point, or if its owner already does. Granting
it releases the owner's previous email, so outcomes depend on earlier ones. There are two phases:

1. Bulk inference. Scans over each owner's and each email's timeline compute lower and upper bounds
   on how long an email is held. This resolves nearly all claims, including those on hot keys.
2. Sequential replay. Unresolved claims form independent conflict groups. Each is streamed in order
   through one task, whose only state is the current ownership of that group's emails.
"""

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.runtime import map_batches, materialize
from tierline.scale.components import connected_components
from tierline.scale.joins import join_dimension, union_by_name
from tierline.scale.series import Series

_DAWN, _FOREVER = -(2**63), 2**63 - 1
_CLAIM_COLUMNS = ("seq", "owner", "email")


def resolve_email_claims(claims: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the ``seq`` of every granted claim.

    ``claims`` has a unique ``seq``, an ``email`` and an ``owner``, null for a new customer. An
    optional column ``newcomer`` links a new customer's later claims to the ``seq`` of their first,
    and they are rejected unless that one is granted.
    ``holdings`` has one row per ``owner`` with their initial ``email``, which owners may share.
    """
    first_claim_seq = (
        F.coalesce("newcomer", "seq") if "newcomer" in claims.columns else F.col("seq")
    )
    claims = claims.withColumn("newcomer", F.when(F.isnull("owner"), first_claim_seq))
    all_claims = materialize(
        union_by_name(claims, _build_initial_claims(claims, holdings)), "email-claims"
    )
    by_owner = Series.of(all_claims, ["owner", "newcomer"], "seq")
    by_email = Series.of(all_claims, ["email"], "seq")

    def evaluate_claims(df: DataFrame) -> DataFrame:
        return materialize(
            _with_email_availability(_with_ownership_bounds(df, by_owner), by_email),
            "email-claims",
        )

    evaluated = evaluate_claims(
        _apply_decisions(evaluate_claims(all_claims), _infer_decision())
    )
    candidates = evaluated.where(~_infer_decision().eqNullSafe(False))
    # A granted claim is needed in the replay only if an unresolved claim could release its email.
    to_replay = candidates.where("granted IS NULL OR sure_until < until")
    granted_seqs = candidates.where("granted AND NOT is_start <=> true").select("seq")
    return granted_seqs.union(_replay_claims(_with_conflict_groups(to_replay)))


def _build_initial_claims(claims: DataFrame, holdings: DataFrame) -> DataFrame:
    """Convert the initial holdings of claimed emails into claims granted before all others.

    Holders with no claims are interchangeable, so they are deduplicated to one row per email. The
    others get a hashed ``seq``, so that the many holders of one email can be split across tasks.
    """
    claimants = (
        claims.select("owner", F.col("owner").alias("mover")).dropna().distinct()
    )
    claimed_holdings = join_dimension(
        holdings, claims.select("email").distinct(), "email", "left_semi"
    )
    holders = (
        claimed_holdings.join(claimants, "owner", "left")
        .select("mover", "email")
        .distinct()
    )
    return holders.select(
        (F.lit(_DAWN) + F.pmod(F.xxhash64("mover"), F.lit(2**40))).alias("seq"),
        F.col("mover").alias("owner"),
        F.when(F.isnull("mover"), F.xxhash64("email")).alias("newcomer"),
        "email",
        F.lit(True).alias("granted"),
        F.lit(True).alias("is_start"),
    )


def _with_ownership_bounds(claims: DataFrame, by_owner: Series) -> DataFrame:
    """Add lower (``sure_until``) and upper (``until``) bounds on when each claim would end."""
    granted = F.col("granted")
    email = F.col("email")
    seq = F.col("seq")
    df = by_owner.before(
        claims, latest={"previous": email, "last_held": F.when(granted, email)}
    )
    email_changed = ~email.eqNullSafe(F.col("previous"))
    # A repeat claim on an email that the owner is known to hold is always granted.
    df = by_owner.up_to(
        df, latest={"holds": F.when(granted, True).when(email_changed, False)}
    )
    df = df.withColumn("granted", F.when(F.col("holds"), True))
    bounds = {"sure_until": F.when(email_changed, seq), "until": F.when(granted, seq)}
    return by_owner.after(df, earliest=bounds).withColumns(
        {name: F.coalesce(name, F.lit(_FOREVER)) for name in bounds}
    )


def _with_email_availability(claims: DataFrame, by_email: Series) -> DataFrame:
    """Add whether earlier claims prove that the email is ``taken``, or ``free`` of other owners."""
    running_max_exprs = {
        "held_until": F.when(F.col("granted"), F.col("sure_until")),
        "wanted_until": F.col("until"),
        "greatest_owner": F.coalesce("owner", F.lit(_FOREVER)),
        "least_owner_inverted": F.coalesce(F.bitwise_not("owner"), F.lit(_FOREVER)),
    }
    is_sole_claimant = "greatest_owner = owner AND least_owner_inverted = ~owner"
    return by_email.before(claims, peaks=running_max_exprs).select(
        *(
            *_CLAIM_COLUMNS,
            "newcomer",
            "is_start",
            "granted",
            "last_held",
            "sure_until",
            "until",
        ),
        F.expr("coalesce(held_until > seq, false)").alias("taken"),
        F.expr(f"coalesce(wanted_until < seq, true) OR ({is_sole_claimant})").alias(
            "free"
        ),
    )


def _infer_decision() -> Column:
    """Return true if a claim is granted, false if it is rejected, and null if it is unresolved.

    Initial holders can share an email, so a taken email may still be the claimant's own.
    """
    may_own_email = F.col("email").eqNullSafe(F.col("last_held"))
    succeeds = F.col("granted") | (F.col("free") & _claimant_exists())
    return F.when(succeeds, True).when(F.col("taken") & ~may_own_email, False)


def _claimant_exists() -> Column:
    """Return whether the claimant is known not to be a new customer whose first claim failed."""
    return F.expr("owner IS NOT NULL OR newcomer = seq OR last_held IS NOT NULL")


def _apply_decisions(claims: DataFrame, decision: Column) -> DataFrame:
    """Record each decision in ``granted`` and drop rejected claims, which have no effect."""
    granted = F.coalesce("granted", decision).alias("granted")
    return claims.select(*_CLAIM_COLUMNS, "newcomer", "is_start", granted).where(
        "NOT granted <=> false"
    )


def _with_conflict_groups(claims: DataFrame) -> DataFrame:
    """Add ``tangle``, the conflict group: a connected component of claims linked by email or owner.

    A granted claim splits its owner's timeline, so an owner with many claims doesn't merge all
    groups into one.
    """
    email_node = F.xxhash64("email")
    owner_period_node = F.xxhash64("owner", "newcomer", "until")
    edges = claims.withColumns({"a": email_node, "b": owner_period_node})
    return join_dimension(edges, connected_components(edges).toDF("a", "tangle"), "a")


def _replay_claims(claims: DataFrame) -> DataFrame:
    """Replay each conflict group in order and return the ``seq`` of the newly granted claims."""
    state_cols = "until", "granted", "taken", _claimant_exists().alias("exists")
    replay_input = claims.select("tangle", *_CLAIM_COLUMNS, "newcomer", *state_cols)
    sorted_claims = replay_input.repartition("tangle").sortWithinPartitions(
        "tangle", "seq"
    )
    return map_batches(sorted_claims, _replay_batches, "seq bigint")


def _replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group_id, ownership = None, _EmailOwnership()
    for batch in batches:
        granted_seqs = []
        for claim in batch.to_pylist():
            if claim["tangle"] != group_id:
                group_id = claim["tangle"]
                ownership = _EmailOwnership()
            if ownership.apply(claim) and not claim["granted"]:
                granted_seqs.append(claim["seq"])
        yield pa.record_batch({"seq": pa.array(granted_seqs, pa.int64())})


class _EmailOwnership:
    """Tracks currently held emails by owner period, which ends at the owner's next granted claim."""

    def __init__(self) -> None:
        self._email_of: dict[tuple, str] = {}
        self._holders_of: Counter[str] = Counter()
        self._endings: list[tuple] = []

    def apply(self, claim: dict) -> bool:
        """Release the periods that ended before the claim, then grant it if the rules allow."""
        while self._endings and self._endings[0][0] < claim["seq"]:
            self._release(heappop(self._endings))
        email = claim["email"]
        period = (claim["until"], claim["owner"], claim["newcomer"])
        claimant_exists = claim["exists"] or period in self._email_of
        can_acquire = (
            claimant_exists and not claim["taken"] and email not in self._holders_of
        )
        if not (claim["granted"] or can_acquire or self._email_of.get(period) == email):
            return False
        if period in self._email_of:
            self._release(period)
        elif claim["until"] != _FOREVER:
            heappush(self._endings, period)
        self._email_of[period] = email
        self._holders_of[email] += 1
        return True

    def _release(self, period: tuple) -> None:
        email = self._email_of.pop(period)
        self._holders_of[email] -= 1
        if not self._holders_of[email]:
            del self._holders_of[email]
