"""Registry of streaming jobs by name."""

from __future__ import annotations

from tillwatch.streaming import alerts, clusters, records, totals
from tillwatch.streaming.job import StreamJob

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "monthly-measures": totals.MonthlyMeasures,
    "live-peer-scores": totals.LivePeerScores,
    "store-daily-close": totals.StoreDailyClose,
    "current-transactions": records.CurrentTransactions,
    "till-sessions": records.TillSessions,
    "pattern-alerts": alerts.PatternAlerts,
    "repeat-refund-alerts": alerts.RepeatRefundCases,
    "terminal-spikes": alerts.TerminalSpikes,
    "void-resale-pairs": alerts.VoidResalePairs,
    "cluster-updates": clusters.ClusterUpdates,
}
