SELECT DISTINCT browser,
       regexp_extract(browser, '^\s*\{.*?"code":("(?:[^"\\]|\\.)*"|[^,}]*)', 1) AS browser_code
FROM ad_log
