"""Sources and sinks: staging files, event logs, warehouse tables, images and videos."""
