"""Models trained on the shop's historical data. Each is fitted on an earlier period and applied to a later one."""
