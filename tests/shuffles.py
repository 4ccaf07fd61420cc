"""Test helper for measuring shuffle write size."""

from collections.abc import Callable


def measure_shuffle_bytes[Result](
    spark, action: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``action`` and return its result and the shuffle bytes written by all executors while it ran."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        executors = context.statusStore().executorList(True)
        return sum(
            executors.apply(i).totalShuffleWrite() for i in range(executors.size())
        )

    bytes_before = get_total_shuffle_bytes()
    result = action()
    return result, get_total_shuffle_bytes() - bytes_before
