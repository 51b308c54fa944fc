"""Budget reports for analysts and dashboards."""
