-- Owners' group messages that mention an owner, tagged with period and intent.
WITH c AS (
  SELECT event_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM feed_events WHERE kind = 'chat'
), d AS (
  SELECT event_id,
         CASE WHEN json_type(j->'data') = 'OBJECT' AND (j->'data')::VARCHAR <> '{}' THEN j->'data'
              WHEN json_type(j->'body'->'data') = 'OBJECT' AND (j->'body'->'data')::VARCHAR <> '{}' THEN j->'body'->'data' END AS d
  FROM c
), m AS (
  SELECT event_id, d,
         CASE WHEN json_type(d->'contextInfo') = 'OBJECT' AND (d->'contextInfo')::VARCHAR <> '{}' THEN d->'contextInfo'
              WHEN json_type(d->'message'->'extendedTextMessage'->'contextInfo') = 'OBJECT'
                   AND (d->'message'->'extendedTextMessage'->'contextInfo')::VARCHAR <> '{}'
              THEN d->'message'->'extendedTextMessage'->'contextInfo' END AS ctx,
         coalesce(d->'message'->>'conversation', d->'message'->'extendedTextMessage'->>'text', '') AS text
  FROM d WHERE d IS NOT NULL
), k AS (
  SELECT event_id, text, lower(text) AS q FROM m
  WHERE coalesce(TRY_CAST((d->'key'->>'fromMe') AS BOOLEAN), false) = false
    AND (d->'key'->>'remoteJid') = '120363000000000001@g.chat.example'
    AND len(list_filter(coalesce(json_extract_string(ctx, '$.mentionedJid[*]'), []),
                        lambda x: contains(x, '5511900000001') OR contains(x, '5511900000002'))) > 0
)
SELECT event_id, text,
       CASE WHEN contains(q, 'hoje') THEN 'today' WHEN contains(q, 'ontem') THEN 'yesterday'
            WHEN contains(q, 'semana passada') THEN 'last_week' WHEN contains(q, 'semana') THEN 'this_week'
            WHEN contains(q, 'mês passado') OR contains(q, 'mes passado') THEN 'last_month' ELSE 'this_month' END AS period,
       CASE WHEN contains(q, 'sumido') OR contains(q, 'resgate') THEN 'lapsed' WHEN contains(q, 'meta') THEN 'goal'
            WHEN contains(q, 'ticket') THEN 'ticket' WHEN contains(q, 'cancel') THEN 'cancellations'
            WHEN contains(q, 'fatur') OR contains(q, 'vendeu') OR contains(q, 'venda') OR contains(q, 'quanto fez') OR contains(q, 'receita') THEN 'revenue'
            WHEN contains(q, 'pedido') THEN 'orders'
            WHEN contains(q, 'estoque') OR contains(q, 'insumo') OR contains(q, 'posição') THEN 'stock' ELSE 'help' END AS intent
FROM k
