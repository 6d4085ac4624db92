"""Host CPU, memory and disk usage metrics, parsed from raw command output and daily text logs."""
