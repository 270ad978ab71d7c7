"""Validation and error handling shared by snapshot and range responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when

IS_ACCEPTED = "outcome = 'accepted'"

# Null out the bodies of failed requests to avoid parsing them unnecessarily.
BODY_IF_HTTP_OK = "IF(status < 400, body, NULL)"


def outcome(**rejection_rules: Column) -> Column:
    """Return the first matching rejection reason or ``accepted``, checking HTTP status first."""
    result = when(isnull("status"), "no_response").when(
        expr("status >= 400"), "http_error"
    )
    for reason, condition in rejection_rules.items():
        result = result.when(condition, reason)
    return result.otherwise("accepted")


def filter_accepted(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the accepted responses. If ``strict``, fail the job on the first rejected one."""
    if not strict:
        return validated_df.filter(IS_ACCEPTED)
    error_expr = (
        "raise_error(concat('Response ', payload_id, ' was rejected: ', outcome))"
    )
    return validated_df.filter(f"IF({IS_ACCEPTED}, true, {error_expr})")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected responses, each with its rejection ``reason``."""
    return validated_df.filter(f"NOT {IS_ACCEPTED}").withColumnRenamed(
        "outcome", "reason"
    )


def drop_accepted_bodies(
    validated_df: DataFrame, keep_condition: str = "false"
) -> DataFrame:
    """Null out the bodies of accepted responses unless they match ``keep_condition``.

    The remaining bodies are retained because they may be needed for quarantine.
    """
    return validated_df.withColumn(
        "body", expr(f"IF({IS_ACCEPTED} AND NOT {keep_condition}, NULL, body)")
    )
