"""Sources and sinks: the raw tables, landed feed files, the annual CSV cache and keyed stores."""
