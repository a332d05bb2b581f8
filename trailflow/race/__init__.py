"""Race business logic: checkpoints, roster, scan correction, spreadsheet times, priority merge and timelines."""
