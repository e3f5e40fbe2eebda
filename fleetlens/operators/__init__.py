"""Stateless and aggregate operators over readings and alerts, batch or streaming."""
