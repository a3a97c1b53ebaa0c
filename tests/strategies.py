"""Hypothesis strategies that generate records for property-based tests."""

from hypothesis import HealthCheck, settings
from hypothesis import strategies as st

from txnrisk.schema import FIELD_TYPES

# Each example runs a Spark job, so use a few examples with many records each.
FEW_LARGE_EXAMPLES = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

VALUE_STRATEGIES = {
    "string": st.text(max_size=12) | st.text(' ,"\\\r\n\t#{}a', max_size=6),
    "int": st.integers(-(2**31), 2**31 - 1),
    "double": st.floats(),
}
records = st.fixed_dictionaries(
    {name: st.none() | VALUE_STRATEGIES[dtype] for name, dtype in FIELD_TYPES.items()}
)
record_lists = st.lists(records, min_size=40, max_size=60)
