-- Half a hundredth of a unit is 125 characters, so each further unit starts 125 past a multiple.
SELECT workspace_id, artifact_id, created_on,
    if(translated_text IS NULL, NULL,
        greatest(1, (length(rtrim(translated_text, ' ')) + 24875) // 25000)) AS units
FROM case_artifacts
JOIN (${app_workspaces}) USING (workspace_id)
WHERE kind = 'translation' AND app = 'Translate' AND created_on IS NOT NULL
