"""Row-level expressions shared by the operators. None of them runs Python on the executors."""
