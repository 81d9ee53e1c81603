"""Task functions are pickled once and reused across tree levels and trees."""

import pickle
from unittest.mock import Mock

from foldstack.models import binned_rows


class Doubler:
    def __init__(self):
        self.pickled = Mock(return_value=(getattr, (2, "__mul__")))

    def __reduce__(self):
        return self.pickled()


def test_task_function_is_pickled_once_across_passes():
    doubler = Doubler()
    serialized_tasks = [
        binned_rows.cloudpickle.dumps(binned_rows._pickle_once(doubler))
        for _ in range(3)
    ]
    assert [pickle.loads(task)(21) for task in serialized_tasks] == [42] * 3
    assert doubler.pickled.call_count == 1
