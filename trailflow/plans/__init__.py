"""Jobs that write data: the bronze, silver and gold layers, their orchestration, and table maintenance."""
