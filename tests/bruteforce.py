"""Row-at-a-time Python versions of the ordered request rules, used as test oracles.

They read the same Parquet files with DuckDB and walk the request log one
request at a time, exactly as the service handled it.
"""

from __future__ import annotations

import json
import re

from tests.compare import duck

EMAIL = re.compile(r"[^@\s]+@[^@\s]+\.[^@\s]+\Z")
LENGTHS = {"first_name": 100, "last_name": 100, "email": 255, "phone": 20}


def _obj(body):
    try:
        v = json.loads(body)
    except Exception:
        return None
    return v if isinstance(v, dict) else None


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def current_customers(con):
    rows = con.execute("""
        SELECT customer_id, first_name, last_name, email, phone, created_at FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id
                 ORDER BY export_year DESC, export_month DESC) rn FROM customer_exports)
        WHERE rn = 1""").fetchall()
    return {r[0]: dict(zip(["customer_id", "first_name", "last_name", "email", "phone",
                            "created_at"], r)) for r in rows}


def current_products(con):
    rows = con.execute("""
        SELECT product_id, stock_quantity, price FROM (
          SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC,
            product_name NULLS FIRST, category NULLS FIRST, price NULLS FIRST,
            stock_quantity NULLS FIRST, seller_id NULLS FIRST, description NULLS FIRST,
            image NULLS FIRST) rn
          FROM product_snapshots WHERE product_id IS NOT NULL AND product_name IS NOT NULL
            AND category IS NOT NULL) WHERE rn = 1""").fetchall()
    return {r[0]: {"stock": r[1], "price": r[2]} for r in rows}


def requests(con, entity, action):
    return con.execute(f"""SELECT seq, target_id, body, requested_at FROM change_requests
                          WHERE entity = '{entity}' AND action = '{action}' ORDER BY seq""").fetchall()


def patch_customers(root, with_deletes=False):
    con = duck(root)
    cur = current_customers(con)
    actions = "('patch', 'delete')" if with_deletes else "('patch')"
    log = con.execute(f"""SELECT seq, target_id, body, action FROM change_requests
                          WHERE entity = 'customer' AND action IN {actions}
                          ORDER BY seq""").fetchall()
    for seq, target, body, action in log:
        if action == "delete":
            ids = {str(k): k for k in cur}
            if target in ids:
                del cur[ids[target]]
            continue
        v = _obj(body)
        if v is None:
            continue
        ids = {str(k): k for k in cur}
        if target not in ids:
            continue
        cid = ids[target]
        fields = {f: v.get(f) for f in ("first_name", "last_name", "email", "phone")
                  if v.get(f) is not None}
        if any(not isinstance(x, str) for x in fields.values()):
            continue
        if "email" in fields and not EMAIL.match(fields["email"]):
            continue
        if any(len(x) > LENGTHS[f] for f, x in fields.items()):
            continue
        if "email" in fields and any(c != cid and r["email"] == fields["email"]
                                     for c, r in cur.items()):
            continue
        cur[cid].update(fields)
    return cur


def patch_sellers(root):
    con = duck(root)
    cur = {r[0]: dict(zip(["seller_id", "name", "email", "phone", "address", "created_at"], r))
           for r in con.execute("SELECT * FROM sellers").fetchall()}
    for seq, target, body, _ in requests(con, "seller", "patch"):
        v = _obj(body)
        if v is None:
            continue
        ids = {str(k): k for k in cur}
        if target not in ids:
            continue
        sid = ids[target]
        fields = {f: v[f] for f in ("name", "email", "phone", "address") if f in v}
        fields = {f: (x if x is None or isinstance(x, str) else json.dumps(x))
                  for f, x in fields.items()}
        e = fields.get("email")
        if e is not None and not EMAIL.match(e):
            continue
        if e is not None and any(s != sid and r["email"] == e for s, r in cur.items()):
            continue
        cur[sid].update(fields)
    return cur


def _purchase_valid(v):
    if v is None:
        return False
    for f in ("product_id", "customer_id", "seller_id", "quantity"):
        if v.get(f) is None:
            return False
    if not isinstance(v["product_id"], str):
        return False
    if not (_is_int(v["customer_id"]) and _is_int(v["seller_id"]) and _is_int(v["quantity"])):
        return False
    if v.get("price_at_time") is not None and not _is_num(v["price_at_time"]):
        return False
    if v.get("purchased_at") is not None and not isinstance(v["purchased_at"], str):
        return False
    return v["quantity"] > 0


def stock_replay(root, with_cancels):
    con = duck(root)
    prods = current_products(con)
    stock = {p: (r["stock"] or 0) for p, r in prods.items()}
    stored = {}
    for pid, prod, qty in con.execute("""
            SELECT purchase_id, product_id, quantity FROM (SELECT DISTINCT * FROM raw_purchases
            WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
              AND purchased_at IS NOT NULL) WHERE purchase_id IS NOT NULL""").fetchall():
        stored.setdefault(pid, []).append((prod, qty or 0))
    log = con.execute("""SELECT seq, action, target_id, body FROM change_requests
                         WHERE entity = 'purchase' ORDER BY seq""").fetchall()
    decisions = {}
    cancelled = set()
    for seq, action, target, body in log:
        if action == "create":
            v = _obj(body)
            if not _purchase_valid(v):
                continue
            p = v["product_id"]
            if p not in stock:
                decisions[seq] = (False, None)
                continue
            if stock[p] >= v["quantity"]:
                stock[p] -= v["quantity"]
                decisions[seq] = (True, stock[p])
            else:
                decisions[seq] = (False, stock[p])
        elif action == "delete" and with_cancels:
            if target in stored and target not in cancelled:
                cancelled.add(target)
                for prod, q in stored[target]:
                    if prod in stock:
                        stock[prod] += q
    return decisions, stock


def seed_customers(root):
    con = duck(root)
    cur = current_customers(con)
    ids = set(cur)
    emails = {r["email"] for r in cur.values()}
    pat = re.compile(r"INSERT INTO customers \(customer_id, first_name, last_name, email, "
                     r"created_at\) VALUES \(([0-9]+), '([^']+)', '([^']+)', '([^']+)', "
                     r"'([^']+)'\);")
    out = []
    for line_no, line in con.execute("SELECT line_no, line FROM customer_dump ORDER BY line_no"
                                     ).fetchall():
        m = pat.search(line)
        if not m:
            continue
        cid, email = int(m.group(1)), m.group(4)
        if cid in ids or email in emails:
            continue
        ids.add(cid)
        emails.add(email)
        out.append((cid, m.group(2), m.group(3), email))
    return out


FIELDS = {
    "purchases": [("product_id", "string", True), ("customer_id", "integer", True),
                  ("seller_id", "integer", True), ("quantity", "integer", True),
                  ("price_at_time", "number", False), ("purchased_at", "timestamp", False)],
    "customers": [("first_name", "string", True), ("last_name", "string", True),
                  ("email", "string", True), ("phone", "string", False)],
    "products": [("name", "string", True), ("description", "string", True),
                 ("category", "string", True), ("price", "number", True),
                 ("stock", "integer", True), ("image", "string", False)],
    "sellers": [(n, "string", True) for n in ("name", "email", "phone", "address")],
}


def _iso_ok(text):
    import datetime as dt
    try:
        dt.datetime.fromisoformat(text)
        return True
    except ValueError:
        return False


def _type_ok(kind, x):
    if kind == "integer":
        return _is_int(x)
    if kind == "number":
        return _is_num(x)
    if kind == "timestamp":
        return isinstance(x, str) and _iso_ok(x)
    return isinstance(x, str)


def record_errors(rec, entity):
    rec = rec if isinstance(rec, dict) else {}
    specs = FIELDS[entity]
    errs = [f"missing:{n}" for n, _, req in specs if req and rec.get(n) is None]
    ok = {}
    for n, kind, _ in specs:
        present = rec.get(n) is not None
        ok[n] = present and _type_ok(kind, rec[n])
        if present and not ok[n]:
            errs.append(f"type:{n}")
    if ok.get("quantity") and rec["quantity"] <= 0:
        errs.append("quantity_not_positive")
    if entity == "products":
        if ok["price"] and rec["price"] <= 0:
            errs.append("price_not_positive")
        if ok["stock"] and rec["stock"] < 0:
            errs.append("stock_negative")
    if ok.get("email") and not EMAIL.match(rec["email"]):
        errs.append("email_format")
    if entity == "customers":
        for n, limit in LENGTHS.items():
            if ok[n] and len(rec[n]) > limit:
                errs.append(f"length:{n}")
    return errs


def validate_records(root):
    con = duck(root)
    out = {}
    for rid, entity, body in con.execute(
            "SELECT request_id, entity, body FROM bulk_requests").fetchall():
        v = _obj(body)
        arr = v.get(entity) if v is not None else None
        if not isinstance(arr, list):
            out[(rid, None)] = ["malformed_body"]
            continue
        for i, rec in enumerate(arr):
            out[(rid, i)] = record_errors(rec, entity)
    return out


def admit_customers(root):
    con = duck(root)
    stored = {r["email"] for r in current_customers(con).values()}
    out = {}
    for rid, body in con.execute("""SELECT request_id, body FROM bulk_requests
                                    WHERE entity = 'customers' ORDER BY request_id""").fetchall():
        v = _obj(body)
        arr = v.get("customers") if v is not None else None
        if not isinstance(arr, list) or any(record_errors(r, "customers") for r in arr):
            continue
        for i, rec in enumerate(arr):
            e = rec["email"]
            if e in stored:
                out[(rid, i)] = (False, f"Email already exists: {e}")
            else:
                stored.add(e)
                out[(rid, i)] = (True, None)
    return out


def decode_messages(root):
    con = duck(root)
    out = {}
    for off, value in con.execute("SELECT msg_offset, value FROM purchase_messages").fetchall():
        try:
            v = json.loads(bytes(value).decode("utf-8"))
        except Exception:
            v = None
        if not isinstance(v, dict):
            out[off] = ("malformed",) + (None,) * 5
        elif v.get("deleted") is True:
            out[off] = ("delete",) + (None,) * 5
        else:
            pid = v.get("product_id")
            pid = pid if isinstance(pid, str) else (str(pid) if _is_int(pid) else None)
            out[off] = ("purchase",
                        v.get("customer_id") if _is_int(v.get("customer_id")) else None,
                        pid,
                        v.get("seller_id") if _is_int(v.get("seller_id")) else None,
                        v.get("quantity") if _is_int(v.get("quantity")) else None,
                        float(v["price_at_time"]) if _is_num(v.get("price_at_time")) else None)
    return out


def _utc(ts):
    import datetime as dt
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def events(root):
    """Purchase events: (offset, time filled from the broker, category, price, quantity)."""
    import datetime as dt

    con = duck(root)
    cats = {r[0]: r[1] for r in con.execute("""
        SELECT product_id, category FROM (
          SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC,
            product_name NULLS FIRST, category NULLS FIRST, price NULLS FIRST,
            stock_quantity NULLS FIRST, seller_id NULLS FIRST, description NULLS FIRST,
            image NULLS FIRST) rn
          FROM product_snapshots WHERE product_id IS NOT NULL AND product_name IS NOT NULL
            AND category IS NOT NULL) WHERE rn = 1""").fetchall()}
    out = []
    for off, ts, value in con.execute(
            "SELECT msg_offset, msg_ts, value FROM purchase_messages").fetchall():
        try:
            v = json.loads(bytes(value).decode("utf-8"))
        except Exception:
            continue
        if not isinstance(v, dict) or v.get("deleted") is True:
            continue
        t = None
        if isinstance(v.get("purchased_at"), str):
            try:
                t = dt.datetime.fromisoformat(v["purchased_at"])
            except ValueError:
                t = None
        t = _utc(t) if t is not None else _utc(ts)
        pid = v.get("product_id")
        pid = pid if isinstance(pid, str) else (str(pid) if _is_int(pid) else None)
        price = float(v["price_at_time"]) if _is_num(v.get("price_at_time")) else None
        qty = v["quantity"] if _is_int(v.get("quantity")) else None
        out.append((off, t, cats.get(pid, "Unknown"), price, qty))
    return out


def sliding_windows(root, slide_minutes=10, size_minutes=60):
    import datetime as dt
    from collections import defaultdict

    epoch = dt.datetime(1970, 1, 1)
    agg = defaultdict(lambda: [0, None, None])
    for _, t, cat, price, qty in events(root):
        micros = (t - epoch) // dt.timedelta(microseconds=1)
        step = slide_minutes * 60_000_000
        last = micros // step * step
        for k in range(size_minutes // slide_minutes):
            start = last - k * step
            a = agg[(cat, epoch + dt.timedelta(microseconds=start))]
            a[0] += 1
            if price is not None:
                a[1] = round((a[1] or 0) + price, 8)
            if qty is not None:
                a[2] = (a[2] or 0) + qty
    return {k: tuple(v) for k, v in agg.items()}


def _valid(v, entity):
    return v is not None and not record_errors(v, entity)


SELLER_FIELDS = ("name", "email", "phone", "address")


def insert_records(root):
    con = duck(root)
    cust = current_customers(con)
    emails = {"customer": {r["email"] for r in cust.values()},
              "seller": {r[0] for r in con.execute("SELECT email FROM sellers").fetchall()}}
    top = {"customer": max(cust), "seller": con.execute(
        "SELECT max(seller_id) FROM sellers").fetchall()[0][0]}
    out = {}
    for seq, entity, body in con.execute("""
            SELECT seq, entity, body FROM change_requests WHERE action = 'create'
              AND entity IN ('customer', 'seller', 'product') ORDER BY seq""").fetchall():
        v = _obj(body)
        if entity == "seller":
            ok = v is not None and all(isinstance(v.get(f), str) for f in SELLER_FIELDS) \
                and bool(EMAIL.match(v["email"]))
        else:
            ok = _valid(v, entity + "s")
        if not ok:
            out[seq] = (False, "invalid", None)
            continue
        if entity == "product":
            out[seq] = (True, None, None)
            continue
        if v["email"] in emails[entity]:
            out[seq] = (False, "duplicate_email", None)
            continue
        emails[entity].add(v["email"])
        top[entity] += 1
        out[seq] = (True, None, top[entity])
    return out


def replace_products(root):
    con = duck(root)
    cur = {r[0]: list(r[1:]) for r in con.execute("""
        SELECT product_id, product_name, description, category, price, stock_quantity, image,
               seller_id FROM (
          SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC,
            product_name NULLS FIRST, category NULLS FIRST, price NULLS FIRST,
            stock_quantity NULLS FIRST, seller_id NULLS FIRST, description NULLS FIRST,
            image NULLS FIRST) rn
          FROM product_snapshots WHERE product_id IS NOT NULL AND product_name IS NOT NULL
            AND category IS NOT NULL) WHERE rn = 1""").fetchall()}
    for seq, target, body, _ in requests(con, "product", "replace"):
        v = _obj(body)
        if target not in cur or not _valid(v, "products"):
            continue
        cur[target][:6] = [v["name"], v["description"], v["category"], float(v["price"]),
                           v["stock"], v.get("image")]
    return cur


def delete_records(root):
    con = duck(root)
    exists = {
        "customer": {str(k) for k in current_customers(con)},
        "seller": {str(r[0]) for r in con.execute("SELECT seller_id FROM sellers").fetchall()},
        "product": set(current_products(con)),
    }
    gone = {k: set() for k in exists}
    for entity, target in con.execute("""
            SELECT entity, target_id FROM change_requests WHERE action = 'delete'
              AND entity IN ('customer', 'seller', 'product') ORDER BY seq""").fetchall():
        if target in exists[entity]:
            exists[entity].discard(target)
            gone[entity].add(target)
    return gone


def price_purchases(root):
    import datetime as dt

    con = duck(root)
    prods = current_products(con)
    out = {}
    for seq, _, body, requested_at in requests(con, "purchase", "create"):
        v = _obj(body)
        if not _purchase_valid(v):
            out[seq] = ("invalid", None, None)
        elif v["product_id"] not in prods:
            out[seq] = ("unknown_product", None, None)
        else:
            price = v.get("price_at_time")
            if price is None or price == 0:
                price = prods[v["product_id"]]["price"]
            t = v.get("purchased_at")
            t = _utc(dt.datetime.fromisoformat(t)) if t else _utc(requested_at)
            total = None if price is None else float(price) * v["quantity"]
            out[seq] = ("priced", total, t)
    return out


def cancel_purchases(root):
    con = duck(root)
    prods = current_products(con)
    stored = {}
    for pid, prod, qty in con.execute("""
            SELECT purchase_id, product_id, quantity FROM (SELECT DISTINCT * FROM raw_purchases
            WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
              AND purchased_at IS NOT NULL) WHERE purchase_id IS NOT NULL""").fetchall():
        stored.setdefault(pid, []).append((prod, qty or 0))
    returned = {}
    done = set()
    for _, target, _, _ in requests(con, "purchase", "delete"):
        if target in stored and target not in done:
            done.add(target)
            for prod, q in stored[target]:
                if prod in prods:
                    returned[prod] = returned.get(prod, 0) + q
    return {p: (u, (prods[p]["stock"] or 0) + u) for p, u in returned.items()}


def _time(text):
    import datetime as dt
    return _utc(dt.datetime.fromisoformat(text))


def request_log(root):
    """Walk the whole log once: (refused requests with reasons, purchases left, customer versions)."""
    con = duck(root)
    people = {"customer": {k: dict(v) for k, v in current_customers(con).items()},
              "seller": {r[0]: dict(zip(["seller_id", "name", "email", "phone", "address", "created_at"], r))
                         for r in con.execute("SELECT * FROM sellers").fetchall()}}
    next_id = {e: max(rows, default=0) + 1 for e, rows in people.items()}
    products = {p: {"stock": r["stock"] or 0, "price": r["price"]} for p, r in current_products(con).items()}
    rows = [dict(zip(("purchase_id", "customer_id", "product_id", "seller_id", "quantity", "price_at_time", "purchased_at"), r), seq=None, total_price=None)
            for r in con.execute("""SELECT DISTINCT purchase_id, customer_id, product_id, seller_id, quantity, price_at_time, purchased_at, purchase_date
                                    FROM raw_purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchased_at IS NOT NULL""").fetchall()
            for r in [r[:7]]]
    by_purchase, by_ref = {}, {}
    for row in rows:
        by_purchase.setdefault(row["purchase_id"], []).append(row)
        for e in ("customer", "seller", "product"):
            by_ref.setdefault((e, row[f"{e}_id"]), []).append(row)
    fields = {"customer": ("first_name", "last_name", "email", "phone"), "seller": ("name", "email", "phone", "address")}
    history = {cid: [dict(r, from_seq=None, to_seq=None)] for cid, r in people["customer"].items()}
    refused = {}

    def judge(seq, entity, action, target, body, at):
        v = None if action == "delete" else _obj(body)
        if (entity, action) not in {(e, a) for e in people for a in ("create", "patch", "delete")} | {
                ("product", "create"), ("product", "replace"), ("product", "delete"), ("purchase", "create"), ("purchase", "delete")}:
            return "invalid"
        if action != "delete":
            if v is None:
                return "invalid"
            if action == "patch":
                given = {f: v[f] for f in fields[entity] if f in v and (entity == "seller" or v[f] is not None)}
                if entity == "customer" and (any(not isinstance(x, str) for x in given.values()) or any(len(x) > LENGTHS[f] for f, x in given.items())):
                    return "invalid"
                given = {f: x if x is None or isinstance(x, str) else json.dumps(x) for f, x in given.items()}
                if given.get("email") is not None and not EMAIL.match(given["email"]):
                    return "invalid"
            elif record_errors(v, f"{entity}s"):
                return "invalid"
        if entity in people:
            current, key = people[entity], next((k for k in ([int(target)] if (target or "").lstrip("-").isdigit() else []) if str(k) == target), None)
            if action != "create" and key not in current:
                return f"{entity.capitalize()} not found"
            if action == "delete":
                del current[key]
                for row in by_ref.get((entity, key), []):
                    row[f"{entity}_id"] = None
                if entity == "customer":
                    history[key][-1]["to_seq"] = seq
                return None
            new = {f: v.get(f) for f in fields[entity]} if action == "create" else given
            if new.get("email") is not None and any(r["email"] == new["email"] for k, r in current.items() if action == "create" or k != key):
                return "duplicate_email"
            if action == "create":
                key, next_id[entity] = next_id[entity], next_id[entity] + 1
                current[key] = {f"{entity}_id": key, "created_at": at}
            current[key].update(new)
            if entity == "customer":
                if action == "patch":
                    history[key][-1]["to_seq"] = seq
                history.setdefault(key, []).append(dict(current[key], from_seq=seq, to_seq=None))
            return None
        if entity == "product":
            if action == "create":
                return None
            if target not in products:
                return "Product not found"
            if action == "delete":
                del products[target]
                for row in by_ref.get(("product", target), []):
                    row["product_id"] = None
            else:
                products[target] = {"stock": v["stock"], "price": v["price"]}
            return None
        if action == "delete":
            if target is None or target not in by_purchase:
                return "Purchase not found"
            for row in by_purchase.pop(target):
                row["gone"] = True
                if row["product_id"] in products:
                    products[row["product_id"]]["stock"] += row["quantity"] or 0
            return None
        product = products.get(v["product_id"])
        if product is None:
            return "Product not found"
        if product["stock"] < v["quantity"]:
            return "Not enough stock available"
        if v["customer_id"] not in people["customer"] or v["seller_id"] not in people["seller"]:
            return "unknown_reference"
        product["stock"] -= v["quantity"]
        price = v.get("price_at_time") or product["price"]
        row = {"seq": seq, "customer_id": v["customer_id"], "product_id": v["product_id"], "seller_id": v["seller_id"], "quantity": v["quantity"],
               "price_at_time": price, "total_price": None if price is None else price * v["quantity"], "purchased_at": _time(v["purchased_at"]) if v.get("purchased_at") else at}
        rows.append(row)
        for e in ("customer", "seller", "product"):
            by_ref.setdefault((e, row[f"{e}_id"]), []).append(row)
        return None

    for request in con.execute("SELECT seq, entity, action, target_id, body, requested_at FROM change_requests ORDER BY seq").fetchall():
        if (reason := judge(*request[:5], _utc(request[5]))) is not None:
            refused[request[0]] = reason
    return refused, [r for r in rows if not r.get("gone")], [v for versions in history.values() for v in versions]
