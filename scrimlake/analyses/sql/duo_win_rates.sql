WITH played AS (
    SELECT *, count(*) OVER career AS games, sum(win::INT) OVER career AS wins
    FROM folded_players
    WHERE win IS NOT NULL AND team_id IS NOT NULL
    WINDOW career AS (PARTITION BY username)
)
SELECT a.username AS username_a, b.username AS username_b, count(*) AS games_together,
       avg(win::INT) AS win_rate_together,
       (max(a.wins) - sum(win::INT)) / nullif(max(a.games) - count(*), 0) AS win_rate_a_apart,
       (max(b.wins) - sum(win::INT)) / nullif(max(b.games) - count(*), 0) AS win_rate_b_apart
FROM played a JOIN played b USING (match_id, team_id, win)
WHERE a.username < b.username
GROUP BY a.username, b.username
HAVING games_together >= 2
